"""Rule evaluation over flat records.

A rule is ``{name, salience, when, set}``: ``when`` is a Spark SQL predicate
over the record's fields and ``set`` maps fields to Spark SQL expressions.
Rules fire once per record in descending salience; each sees the fields as
left by the rules before it, and the last write wins. ``fired_rules`` lists
the rules that fired, in firing order. Everything is a projection, so it runs
inside whole-stage code generation with no per-record service call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vibration limits per machine: axis 1 / axis 2 / axis 3 (the shipped quality rules).
VIBRATION_LIMITS = {
    "1": (41, 41, 201),
    "2": (61, 61, 301),
    "3": (201, 401, 361),
}
# Saliences of the A / B / C rules of each machine.
VIBRATION_SALIENCE = {"1": (1, 2, 3), "2": (4, 5, 6), "3": (7, 8, 9)}


def apply_rules(df: DataFrame, rules: Sequence[Mapping], fired_col: str = "fired_rules") -> DataFrame:
    """Apply rules in descending salience; unmatched records pass unchanged."""
    ordered = sorted(enumerate(rules), key=lambda ir: (-ir[1].get("salience", 0), ir[0]))
    out = df.withColumn(fired_col, F.array().cast("array<string>"))
    for i, (_, rule) in enumerate(ordered):
        cond = F.coalesce(F.expr(rule["when"]), F.lit(False))
        flag = f"_fire_{i}"
        out = out.withColumn(flag, cond)
        updates = {field: F.when(F.col(flag), F.expr(expr) if isinstance(expr, str) else expr)
                   .otherwise(F.col(field)) for field, expr in rule["set"].items()}
        updates[fired_col] = F.when(F.col(flag), F.concat(F.col(fired_col), F.array(F.lit(rule["name"])))
                                    ).otherwise(F.col(fired_col))
        out = out.withColumns(updates).drop(flag)
    return out


def vibration_rules(limits: Mapping[str, tuple] = VIBRATION_LIMITS,
                    salience: Mapping[str, tuple] = VIBRATION_SALIENCE) -> list[dict]:
    """The grading rules as generic rules: per machine, classes A, B and C by axes in and out.

    An axis is in when -L < v < L and out when v > L or v < -L; a level equal
    to a limit is neither, so such a part matches no rule.
    """
    rules = []
    for machine, lims in limits.items():
        ins = [f"(vibration_level_{i + 1} > -{L} AND vibration_level_{i + 1} < {L})" for i, L in enumerate(lims)]
        outs = [f"(vibration_level_{i + 1} > {L} OR vibration_level_{i + 1} < -{L})" for i, L in enumerate(lims)]
        n_in = " + ".join(f"CAST({c} AS INT)" for c in ins)
        n_out = " + ".join(f"CAST({c} AS INT)" for c in outs)
        base = f"machine_id = '{machine}'"
        for cls, want_in, want_out, sal in (("A", 3, 0, salience[machine][0]),
                                            ("B", 2, 1, salience[machine][1]),
                                            ("C", 1, 2, salience[machine][2])):
            rules.append({"name": f"M{machine}-{cls}", "salience": sal,
                          "when": f"{base} AND ({n_in}) = {want_in} AND ({n_out}) = {want_out}",
                          "set": {"quality_class": f"'{cls}'"}})
    return rules


def grade_vibration(parts: DataFrame, limits: Mapping[str, tuple] = VIBRATION_LIMITS) -> DataFrame:
    """Grade parts A / B / C in one projection.

    The grading rules are disjoint and never read the field they set, so a
    single pass equals firing them by salience. The limits are a literal map,
    so no join is needed.
    """
    lim = F.create_map(*[x for m, ls in limits.items() for x in (F.lit(m), F.array(*[F.lit(v) for v in ls]))])
    lims = F.element_at(lim, F.col("machine_id"))
    n_in = None
    n_out = None
    for i in range(3):
        v = F.col(f"vibration_level_{i + 1}")
        L = F.element_at(lims, i + 1)
        a = F.when((v > -L) & (v < L), 1).otherwise(0)
        b = F.when((v > L) | (v < -L), 1).otherwise(0)
        n_in = a if n_in is None else n_in + a
        n_out = b if n_out is None else n_out + b
    grade = (F.when(lims.isNull(), None)
             .when((n_in == 3) & (n_out == 0), "A")
             .when((n_in == 2) & (n_out == 1), "B")
             .when((n_in == 1) & (n_out == 2), "C"))
    return parts.withColumn("quality_class", F.coalesce(grade, F.col("quality_class")))
