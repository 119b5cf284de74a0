import inspect
import io

import pytest
from pyspark import cloudpickle
from pyspark.sql.classic.dataframe import DataFrame


class SelfContainedPickler(cloudpickle.CloudPickler):
    """Pickler that rejects any function or class executors would have to import from the library."""

    def reducer_override(self, obj):
        if inspect.isfunction(obj) or inspect.isclass(obj):
            module_parts = (obj.__module__ or "").split(".")
            assert (
                module_parts[0] != "plantledger" or module_parts[1] == "llm"
            ), f"a task needs {obj}"
        return super().reducer_override(obj)


@pytest.fixture(autouse=True)
def tasks_are_self_contained(monkeypatch):
    """Check that mapInArrow functions can run on cluster executors without the library installed.

    Local workers can import the library, which would otherwise hide such a dependency.
    """
    original_map_in_arrow = DataFrame.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        mapped_df = original_map_in_arrow(df, func, schema)
        SelfContainedPickler(io.BytesIO()).dump(func)
        return mapped_df

    monkeypatch.setattr(DataFrame, "mapInArrow", checked_map_in_arrow)
