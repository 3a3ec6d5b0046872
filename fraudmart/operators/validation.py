"""Row-level constraints, derived from declared fields and evaluated in the pass that produces the rows.

A rule is a name and a SQL predicate that is true for rows that violate it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from fraudmart.functions.parsing import finite_or_null
from fraudmart.operators.joins import union_all
from fraudmart.schemas import Field


def build_field_rules(fields: Iterable[Field]) -> dict[str, str]:
    """Build the validation rules for ``fields``, with names like ``missing:account_type``.

    A required foreign key is null when its lookup finds no match, so that rule is named ``unmatched``.
    """
    rules = {}
    for field in fields:
        if field.required:
            rules[f"{'unmatched' if field.parent else 'missing'}:{field.name}"] = (
                f"{field.name} IS NULL"
            )
        if predicate := does_not_fit(field):
            rules[f"overflow:{field.name}"] = predicate
        if predicate := out_of_range_predicate(
            field.name, field.at_least, field.at_most
        ):
            rules[f"out_of_range:{field.name}"] = predicate
    return rules


def does_not_fit(field: Field) -> str | None:
    """Return a predicate for values that exceed the precision or length of ``field``, or None if neither applies."""
    if field.type.startswith("decimal"):
        return f"{field.name} IS NOT NULL AND try_cast({field.name} AS {field.type}) IS NULL"
    if field.max_length is not None:
        return f"length({field.name}) > {field.max_length}"
    return None


def out_of_range_predicate(
    expr: str, min_value: int | None, max_value: int | None
) -> str | None:
    """Return a predicate for values outside the inclusive bounds, or None if there are no bounds."""
    bounds = (("<", min_value), (">", max_value))
    return (
        " OR ".join(f"{expr} {op} {bound}" for op, bound in bounds if bound is not None)
        or None
    )


def broken_rules(rules: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the rules that a row violates, or an empty string if it is valid."""
    return concat_ws(
        ",",
        *(
            F.expr(f"IF({predicate}, '{name}', NULL)")
            for name, predicate in rules.items()
        ),
    )


def cast_to_schema(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Select ``fields`` in order and cast them to their declared types. Assumes that no value overflows."""
    return df.selectExpr(
        *(f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`" for field in fields)
    )


def misfits(fields: Iterable[Field]) -> Column:
    """Return the comma-separated names of the ``fields`` whose values exceed their precision or length."""
    return broken_rules(
        {
            field.name: predicate
            for field in fields
            if (predicate := does_not_fit(field))
        }
    )


def conform_types(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast ``df`` to ``fields``. Overflowing values become null and their columns are listed in ``misfits``."""
    cast_columns = [
        F.expr(
            f"IF({does_not_fit(field) or 'false'}, NULL, try_cast({field.name} AS {field.type}))"
        )
        for field in fields
    ]
    return df.select(*cast_columns, misfits(fields)).toDF(
        *(field.name for field in fields), "misfits"
    )


def apply_defaults(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Conform ``df`` to exactly ``fields``. As in a SQL insert, defaults apply only to omitted columns."""
    input_columns = {name.lower() for name in df.columns}
    omitted = [field for field in fields if field.name not in input_columns]
    if missing_required := [
        field.name for field in omitted if field.required and field.default is None
    ]:
        raise ValueError(f"required columns are missing: {', '.join(missing_required)}")
    return cast_to_schema(
        df.withColumns({field.name: lit(field.default) for field in omitted}), fields
    )


def union_batches(batches: Iterable[DataFrame], fields: Sequence[Field]) -> DataFrame:
    """Union batches that may each have a different subset and order of ``fields``."""
    return union_all(apply_defaults(batch, fields) for batch in batches)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since SQL databases cannot store them."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: finite_or_null(df[name]) for name in float_columns})
