"""Tests for correction request validation. All invalid requests are synthetic test data."""

from plantledger.operators.requests import parse_request_fields
from plantledger.plans.quality.corrections import check_corrections
from plantledger.schema import INGREDIENTS, RECIPE_LINES, PRODUCTION, ROSTER, SHIFTS
from plantledger.sources.dataset import Dataset
from tests.support import make_write_requests, collect_sorted_rows


def output(op, recipe, amount=None, date="2017-08-01"):
    fields = {
        "date_text": date,
        "department": 1,
        "recipe": recipe,
        "number_text": amount,
    }
    return op, "production", fields


def booking(op, employee, department=None):
    fields = {"date_text": "01.08.2017", "employee": employee, "department": department}
    return op, "workers_on_shifts", fields


def compute_expected_findings(dataset):
    tables = {
        table.name: table
        for table in (INGREDIENTS, RECIPE_LINES, PRODUCTION, ROSTER, SHIFTS)
    }

    def get_key(record, table):
        return table.noun, *(record[role] for role in table.key)

    known_keys = {
        get_key(dict(zip(table.roles, row, strict=True)), table)
        for table in tables.values()
        for row in dataset[table.name].collect()
    }
    for request in parse_request_fields(dataset["write_requests"]).collect():
        if request.op == "I" and request.target_table in tables:
            known_keys.add(get_key(request, tables[request.target_table]))
    for request in (
        parse_request_fields(dataset["correction_requests"])
        .orderBy("request_id")
        .collect()
    ):
        table, violations = tables.get(request.target_table), []
        is_update = request.op == "U" and table not in (None, SHIFTS)
        if table and request.op == "I":
            known_keys.add(get_key(request, table))
        if is_update or (request.op == "D" and table in (PRODUCTION, ROSTER)):
            required_keys = [
                get_key(request, table),
                *[get_key(request, SHIFTS)] * (is_update and table is ROSTER),
            ]
            violations += ["null_key"] * (None in required_keys[0])
            violations += [
                f"unknown_{key[0]}"
                for key in required_keys
                if None not in key and key not in known_keys
            ]
        if is_update and table is ROSTER:
            violations += ["department_missing"] * (request.department is None)
        elif is_update and request.number_status == "ok":
            violations += ["number_text_not_positive"] * (request.number <= 0)
        elif is_update and (table, request.number_status) != (RECIPE_LINES, "missing"):
            violations.append(f"number_text_{request.number_status}")
        yield from ((request.request_id, rule) for rule in violations)


def test_reports_expected_violations_for_each_rule(spark, plant):
    cases = [
        (output("U", "pudding", "5"), []),
        (
            output("U", "Pudding", "0.004"),
            ["number_text_not_positive", "unknown_output"],
        ),
        (
            output("U", "pudding", "", date="2017-02-30"),
            ["null_key", "number_text_missing"],
        ),
        (output("D", "pudding", "not read"), []),
        (output("D", "smoked ham"), ["unknown_output"]),
        (output("I", "smoked ham", "1"), []),
        (output("U", "smoked ham", "10000"), ["number_text_too_large"]),
        (booking("U", 1, 2), []),
        (booking("U", 1, 3), ["unknown_shift"]),
        (booking("U", 9), ["department_missing", "unknown_booking"]),
        (booking("D", 2, 3), []),
        (booking("u", 9), []),
        (("U", RECIPE_LINES.name, {"recipe": "pudding", "ingredient": "oats"}), []),
        (
            ("U", RECIPE_LINES.name, {"recipe": "pudding", "ingredient": "leg"}),
            ["unknown_line"],
        ),
        (
            ("U", "ingredients", {"ingredient": "leg ", "number_text": "1,5"}),
            ["number_text_unreadable", "unknown_ingredient"],
        ),
    ]
    shift_insert = "I", "shifts", {"date_text": "2017-08-01 06:00:00", "department": 2}
    source = plant(
        write_requests=make_write_requests([shift_insert, shift_insert]),
        correction_requests=make_write_requests([request for request, _ in cases]),
    )
    expected = [
        (request_id, rule)
        for request_id, (_, rules) in enumerate(cases, 1)
        for rule in rules
    ]
    assert (
        collect_sorted_rows(check_corrections(spark, source), "request_id", "rule_name")
        == expected
    )


def test_matches_sequential_reference_implementation_on_sample(spark, sample):
    expected = sorted(compute_expected_findings(Dataset.open(spark, sample)))
    assert expected
    assert (
        collect_sorted_rows(check_corrections(spark, sample), "request_id", "rule_name")
        == expected
    )


def test_empty_input_returns_no_findings(spark, empty):
    assert check_corrections(spark, empty).isEmpty()
