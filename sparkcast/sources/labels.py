"""Class-name lines: the line number is the class id; an id token, a space, then the name."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def class_names(lines: DataFrame) -> DataFrame:
    """label_set, class_id, token (before the first space), name (after it, unchanged)."""
    sp = F.instr(F.col("line"), " ")
    token = F.when(sp > 0, F.expr("substring(line, 1, instr(line, ' ') - 1)")).otherwise(F.col("line"))
    name = F.when(sp > 0, F.expr("substring(line, instr(line, ' ') + 1)")).otherwise(F.lit(""))
    return lines.select("label_set", F.col("line_no").cast("int").alias("class_id"),
                        token.alias("token"), name.alias("name"))
