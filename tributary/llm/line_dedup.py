"""Boilerplate lines: lines that many distinct sites share.

Every line hash gets a HyperLogLog sketch of the sites it appears on; sketches merge as
partial aggregates, so a line on every page costs one small sketch per task.  Lines whose
estimate is within the sketch's error of the threshold get an exact count of their sites.
Lines above the threshold are then cut from the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import saved

SKETCH_BITS = 12


def _key(text: str) -> list[Column]:
    return [F.xxhash64(text).alias(f"{text}_key"), F.hash(text).alias(f"{text}_key2")]


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """(line_key, line_key2) of the non-blank lines found on ``min_sites`` sites or more."""
    lines = docs.select(F.col(site).cast("string").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.filter("site is not null and trim(line) <> ''").select("site", *_key("line"))
    spread = lines.groupBy("line_key", "line_key2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")
    )
    error = max(1.0, 4 * 1.04 / 2 ** (SKETCH_BITS / 2) * min_sites)
    likely = saved(spread.filter(F.col("sites") >= min_sites - error), "spread")
    sure = likely.filter(F.col("sites") > min_sites + error).drop("sites")
    near = likely.filter(F.col("sites") <= min_sites + error).drop("sites")
    counted = lines.join(near, ["line_key", "line_key2"]).groupBy("line_key", "line_key2").agg(
        F.countDistinct("site").alias("sites")
    )
    return sure.union(counted.filter(F.col("sites") >= min_sites).drop("sites"))


def _lines_to_cut(docs: DataFrame, wide: DataFrame, site: str, min_sites: int, most_removed: float) -> DataFrame:
    """(text_key, text_key2, _cuts): the places of the lines to cut from each text that has any."""
    # What holds for a whole text is found before its lines are dealt out, not again for each.
    pages = docs.select(
        *_key("text"), F.col(site).cast("string").alias("site"), F.length("text").alias("chars"),
        F.size(F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")).alias("filled"),
        F.split("text", "\n").alias("lines"),
    )
    lines = pages.select("text_key", "text_key2", "site", "chars", "filled", F.posexplode("lines").alias("at", "line"))
    lines = lines.select("*", (F.length("line") + 1).alias("size"), *_key("line")).drop("line")
    # The lines to cut depend on the text alone, so equal texts share one entry.
    texts = lines.join(wide, ["line_key", "line_key2"]).groupBy("text_key", "text_key2").agg(
        F.collect_set(F.struct("at", "size", "line_key", "line_key2")).alias("found"),
        F.first("chars").alias("chars"), (F.first("filled") > F.size("found")).alias("own"),
        (F.min("site") < F.max("site")).alias("copied"),
    )
    left = F.col("chars") - F.aggregate("found", F.lit(0), lambda total, line: total + line["size"])
    texts = saved(texts.withColumn("mostly_own", left >= (1 - most_removed) * F.col("chars")), "shared_lines")
    each = texts.select("*", F.explode("found").alias("line")).select("*", "line.*")
    copied = saved(each.groupBy("line_key", "line_key2").agg(
        F.max(F.expr("copied and not own and not mostly_own")).alias("copied"),
        F.count_if("mostly_own").alias("others"),
    ).filter(F.col("copied") & (F.col("others") < min_sites)).select("line_key", "line_key2"), "copied_lines")
    short = each.filter("own and not mostly_own").join(copied, ["line_key", "line_key2"], "left_anti")
    short = saved(short.groupBy("text_key", "text_key2").agg(
        F.sort_array(F.collect_list(F.struct("at", "line_key", "line_key2"))).alias("cut")), "short_pages")
    bodies = short.filter(F.exists("cut", lambda line: F.array_contains("cut.at", line["at"] + 1)))
    first = bodies.groupBy("cut.line_key", "cut.line_key2").agg(F.min(F.struct("text_key", "text_key2")).alias("page"))
    short = short.join(first.select("page.*"), ["text_key", "text_key2"], "left_anti")
    return texts.filter("mostly_own").select("text_key", "text_key2", F.col("found.at").alias("_cuts")).union(
        short.select("text_key", "text_key2", F.col("cut.at").alias("_cuts")))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10,
                       most_removed: float = 0.5) -> DataFrame:
    """``docs`` without widespread lines in ``text``, and with n_lines and n_removed.

    A document made of widespread lines alone is a copy that many sites carry, not a page
    with boilerplate, and stays as it is.  So that altered copies keep their body too, a
    document that would lose more than ``most_removed`` of its characters keeps the lines
    of such copies, unless ``min_sites`` texts that are mostly their own have the line as
    well.  Where such a document still loses lines that follow each other, they may be the
    body of an article that every site signs in its own way; of the texts that would lose
    the same lines, one keeps them.  Null texts stay null with no lines.  Blank lines are never boilerplate; rows
    without a site count for no site but are cleaned too.  Rows and other columns are kept.
    """
    wide = saved(widespread_lines(docs, site, min_sites), "boilerplate")
    cuts = _lines_to_cut(docs, wide, site, min_sites, most_removed)
    columns = [docs[c] for c in docs.columns if c not in ("n_lines", "n_removed")]
    found = docs.join(cuts, (F.xxhash64(docs["text"]) == cuts["text_key"]) & (F.hash(docs["text"]) == cuts["text_key2"]), "left")
    found = found.select(*columns, "_cuts")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_cuts", at)), "\n")
    cut = F.col("_cuts").isNotNull()
    return found.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long"),
        "n_removed": F.when(cut, F.size("_cuts")).otherwise(0).cast("long"),
        "text": F.when(cut, kept).otherwise(F.col("text")),
    }).drop("_cuts")
