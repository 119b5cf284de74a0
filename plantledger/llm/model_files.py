"""Save and load fitted models, so later batches are whitened or scored exactly like the first.

Intended for ``Whitening`` and ``QualityModel``, whose size is independent of the corpus size.
A model is saved as a Parquet table with one row per array or scalar, in NumPy's ``.npy`` format.
It can therefore be stored on any file system Spark supports, and loading it never executes code.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import is_dataclass
from typing import Any, TypeVar, get_type_hints

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a model to a new directory. Fails if the path already exists."""
    names, contents = zip(*_serialize_fields(model, type(model).__name__), strict=True)
    fields_df = spark.createDataFrame(pa.table({"name": names, "content": contents}))
    fields_df.coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a saved model, bit for bit. Fails if it was not saved as a ``model_cls``."""
    contents = dict(spark.read.parquet(path).select("name", "content").collect())
    return _deserialize_fields(model_cls, model_cls.__name__, contents)


def _serialize_fields(value: Any, name: str) -> Iterator[tuple[str, bytes]]:
    if is_dataclass(value):
        for field, field_value in vars(value).items():
            yield from _serialize_fields(field_value, f"{name}.{field}")
    else:
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        yield name, buffer.getvalue()


def _deserialize_fields(
    target_type: type, name: str, contents: Mapping[str, bytes]
) -> Any:
    if is_dataclass(target_type):
        fields = get_type_hints(target_type).items()
        return target_type(
            **{
                field: _deserialize_fields(field_type, f"{name}.{field}", contents)
                for field, field_type in fields
            }
        )
    if name not in contents:
        raise ValueError(f"the saved model lacks {name}; it has {sorted(contents)}")
    array = np.load(io.BytesIO(contents[name]), allow_pickle=False)
    return array if target_type is np.ndarray else target_type(array)
