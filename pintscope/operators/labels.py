"""Finding a field's value by the label printed next to it.

Shops print facts such as the alcohol content as labelled text: a bold label
followed by the value, an attribute box that holds either of two labels, or a
specification table whose last matching row wins. The page pass emits the
candidate text blocks of each page as rows ``(page_id, site, pos, text)``;
choosing the value is then an ordinary grouped aggregate on ``page_id``:
one ``min_by`` over a per-site ordering key, so no page is ever gathered into
one Python call and the plan stays JVM-side after the parse.

Rule modes:

* ``after``: the first block containing the label; the value is the text after it.
* ``fallback``: the first block containing the first label, else the first
  containing the second, and so on; the value is the whole block.
* ``last``: the last block containing any of the labels; the value is the whole block.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pintscope.functions.text import WS


@dataclass(frozen=True)
class LabelRule:
    selector: str
    mode: str
    labels: tuple[str, ...]
    skip_first: int = field(default=0)


def _priority(labels: tuple[str, ...]) -> Column:
    """Index of the first label the block contains, NULL when none."""
    out = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(labels))):
        out = F.when(F.col("text").contains(label), F.lit(i)).otherwise(out)
    return out


def _matched(labels: tuple[str, ...]) -> Column:
    out = F.lit(None).cast("string")
    for label in reversed(labels):
        out = F.when(F.col("text").contains(label), F.lit(label)).otherwise(out)
    return out


def _after(label: Column) -> Column:
    """Text after the first occurrence of the label, surrounding white space (NBSP too) removed."""
    rest = F.substring(F.col("text"), F.instr(F.col("text"), label) + F.length(label), F.length("text"))
    return F.nullif(F.regexp_replace(rest, f"^{WS}+|{WS}+$", ""), F.lit(""))


def lookup_labelled(blocks: DataFrame, rules: Mapping[str, LabelRule]) -> DataFrame:
    """One row per page that has a labelled value: (page_id, site, label, value).

    ``blocks`` holds ``(page_id, site, pos, text)``; each site's rule picks the
    candidate blocks and the winner as described in the module notes.
    """
    prio = F.lit(None).cast("int")
    label = F.lit(None).cast("string")
    order = F.lit(None).cast("long")
    value_after = F.lit(False)
    for site, rule in rules.items():
        on_site = F.col("site") == site
        p = _priority(rule.labels)
        keep = p.isNotNull() & (F.col("pos") >= rule.skip_first)
        if rule.mode == "last":
            key = (-F.col("pos")).cast("long")
        else:
            key = p.cast("long") * (1 << 31) + F.col("pos")
        prio = F.when(on_site & keep, p).otherwise(prio)
        label = F.when(on_site, _matched(rule.labels)).otherwise(label)
        order = F.when(on_site, key).otherwise(order)
        value_after = F.when(on_site, F.lit(rule.mode == "after")).otherwise(value_after)
    cands = (blocks.where(F.col("site").isin(*rules))
             .select("page_id", "site", "pos", "text", prio.alias("_p"), label.alias("label"),
                     order.alias("_o"), value_after.alias("_after"))
             .where(F.col("_p").isNotNull()))
    cands = cands.withColumn("value", F.when(F.col("_after"), _after(F.col("label"))).otherwise(F.col("text")))
    best = cands.groupBy("page_id", "site").agg(
        F.min_by(F.struct("label", "value"), F.col("_o")).alias("w"))
    return best.select("page_id", "site", F.col("w.label").alias("label"), F.col("w.value").alias("value"))
