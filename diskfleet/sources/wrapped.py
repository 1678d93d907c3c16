"""Union-shaped columns of the wrapped landing feed.

Some writers store a column that may hold a number or a text as a struct
``<member0, member1>`` in which at most one member is set. Unwrapping takes
``member0`` when it is set, else ``member1``, and converts either to the
column's canonical type, so a value gives the same result whichever member
carries it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from diskfleet.functions import decimal_number, integral_number
from diskfleet.sources.schema import DATA_COLUMN_TYPES


def is_union(dtype: DataType) -> bool:
    """True for a struct whose fields are all named ``member<n>``."""
    return isinstance(dtype, StructType) and all(
        f.name.startswith("member") for f in dtype.fields
    ) and len(dtype.fields) > 0


def _convert(member: Column, member_type: DataType, target: str) -> Column:
    if isinstance(member_type, StringType):
        if target in ("int", "bigint"):
            return integral_number(member, target)
        if target == "double":
            return decimal_number(member)
        return member
    # Numbers render as plain decimal digits when the target is text.
    return member.cast(target)


def unwrap_union(name: str, dtype: StructType, target: str, branch: str | None = None) -> Column:
    """One typed value from a union struct; null when the struct is null.

    By default the first set member wins (member0, then member1). With
    ``branch`` only that member is read, and values carried by the other
    members become null.
    """
    members = sorted(dtype.fields, key=lambda f: f.name)
    if branch is not None:
        members = [f for f in members if f.name == branch]
        if not members:
            raise ValueError(f"{name} has no member {branch!r}")
    return F.coalesce(
        *[_convert(F.col(name).getField(f.name), f.dataType, target) for f in members]
    )


def unwrap_unions(df: DataFrame, branches: dict[str, str] | None = None) -> DataFrame:
    """Replaces every union-shaped column by its typed value; others pass.

    ``branches`` maps a column to the one member to read (for feeds whose
    writer is known to use a fixed member); other columns coalesce members.
    """
    branches = branches or {}
    cols = []
    for field in df.schema.fields:
        if is_union(field.dataType):
            target = DATA_COLUMN_TYPES.get(field.name, "string")
            value = unwrap_union(field.name, field.dataType, target, branches.get(field.name))
            cols.append(value.alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def union_member_usage(df: DataFrame) -> DataFrame:
    """Per union column: how often the struct is null, which member carries
    the value, how many text values fail to convert, and empty structs.

    One pass over the table; the per-column counters are summed in a single
    aggregate and then turned into rows with ``stack``.
    """
    aggs = []
    names = []
    for field in df.schema.fields:
        if not is_union(field.dataType):
            continue
        name = field.name
        names.append(name)
        target = DATA_COLUMN_TYPES.get(name, "string")
        members = {f.name: f for f in field.dataType.fields}
        m0 = F.col(name).getField("member0")
        m1 = F.col(name).getField("member1")
        struct_null = F.col(name).isNull()
        in0 = ~struct_null & m0.isNotNull()
        in1 = ~struct_null & m0.isNull() & m1.isNotNull()
        m1_type = members["member1"].dataType
        if isinstance(m1_type, StringType) and target != "string":
            converted = _convert(m1, m1_type, target)
            unparsed = in1 & converted.isNull()
        else:
            unparsed = F.lit(False)
        empty = ~struct_null & m0.isNull() & m1.isNull()
        for label, cond in (
            ("null_struct", struct_null),
            ("in_member0", in0),
            ("in_member1", in1),
            ("unparsed", unparsed),
            ("empty", empty),
        ):
            aggs.append(F.count_if(cond).alias(f"{name}__{label}"))
    wide = df.agg(*aggs)
    labels = ["null_struct", "in_member0", "in_member1", "unparsed", "empty"]
    stack_args = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}__{lab}`" for lab in labels) for n in names
    )
    return wide.selectExpr(
        f"stack({len(names)}, {stack_args}) as (column, {', '.join(labels)})"
    )
