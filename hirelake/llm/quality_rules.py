"""Quality rules for documents: counts within a text, and lines that many documents of a host repeat.

Only DataFrame functions.  Lines are normalised and hashed; each host's distinct documents are counted for each line.  A
line above the limits is taken out of all documents of the host but the first, and a document that is left with little of
its text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.graphs import stored
from hirelake.llm.words import WHITE, WORD, words

SYMBOLS = r"[#*$%&|<>]"
#: Words of a window that counts as repeated, and the rules on the counts.
WINDOW, LEAST_WORDS, MOST_REPEATED_PERCENT = 8, 20, 30
#: A line is boilerplate if it stands in at least so many different documents of a host.  A short line, which may repeat by
#: chance, also has to stand in this share of them.
LEAST_DOCUMENTS, LEAST_SHARE = 10, 0.05
#: Lines with fewer words and fewer bytes than this are short; the bytes count for scripts that put no spaces between words.
SHORT_WORDS, SHORT_BYTES = 5, 40
#: A document is depleted if boilerplate leaves less than this share of its words.
LEAST_LEFT = 0.2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    """A hash of a line without regard to case, digits and the space around it."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line, F.lit(WHITE))), "[0-9]+", "0"))


def _is_short(line: Column) -> Column:
    return (F.regexp_count(line, F.lit(WORD)) < SHORT_WORDS) & (F.octet_length(F.trim(line, F.lit(WHITE))) < SHORT_BYTES)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (words in windows that occur again)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    full = F.filter(_lines(F.col("text")), lambda line: F.trim(line, F.lit(WHITE)) != "")
    out = docs.withColumns({"_words": words(F.col("text")), "_lines": F.transform(full, lambda line: F.xxhash64(line))})
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    window = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    out = out.withColumn("_hashes", F.when(F.size("_words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), window)))
    again = F.size("_hashes") > F.size(F.array_distinct("_hashes"))
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_placed", F.when(again, placed))
    twin = lambda x, i: F.coalesce(F.get("_placed", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("_placed", i + 1)["h"] == x["h"], F.lit(False))
    out = out.withColumn("_starts", F.sort_array(F.transform(F.filter("_placed", twin), lambda x: x["i"])))
    covered = F.aggregate("_starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, i: F.struct(
        (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")), lambda a: a["n"])
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return out.drop("_words", "_lines", "_hashes", "_placed", "_starts")


def boilerplate(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_share: float = LEAST_SHARE) -> DataFrame:
    """For each host and text with boilerplate: _host, _text, lines (keys of the lines to remove) and words in them.

    Copies of one text count as one document of a host.
    """
    full = F.filter(_lines(F.col("text")), lambda line: F.trim(line, F.lit(WHITE)) != "")
    pairs = F.transform(full, lambda line: F.struct(_line_key(line).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("n"), _is_short(line).alias("short")))
    texts = docs.select("_host", "_text", pairs.alias("pairs")).groupBy("_host", "_text").agg(F.first("pairs").alias("pairs"))
    lines = texts.select("_host", "_text", F.explode("pairs").alias("pair")).groupBy("_host", "_text", F.col("pair.line").alias("line")).agg(
        F.sum("pair.n").alias("n"), F.min("pair.short").alias("short"))
    hosts = texts.groupBy("_host").agg((F.count("*") * least_share).alias("limit"))
    common = lines.groupBy("_host", "line").agg(F.count("*").alias("documents"), F.min("_text").alias("home"), F.min("short").alias("short")).where(F.col("documents") >= least_documents)
    common = common.join(hosts, "_host").where("not short or documents >= limit").select("_host", "line", "home")
    found = lines.join(common, ["_host", "line"]).where("_text != home")
    return found.groupBy("_host", "_text").agg(F.collect_list("line").alias("boilerplate"), F.sum("n").alias("n_boilerplate"))


def judged(docs: DataFrame, **limits) -> DataFrame:
    """All columns of docs with the text counts, n_boilerplate (words in lines to remove), boilerplate (keys of those
    lines), base_failed and kept.

    Null texts count as empty and fail; a null source is a host of its own.  Repeated rows are judged alike.  Columns of docs
    that have a result's name are replaced.
    """
    keyed = docs.drop("boilerplate", "n_boilerplate").withColumns({
        "_host": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "_text": F.xxhash64(F.coalesce("text", F.lit("")))})
    common = boilerplate(keyed.select("_host", "_text", "text"), **limits)
    out = with_text_counts(keyed).join(common, ["_host", "_text"], "left").drop("_host", "_text")
    out = out.withColumn("n_boilerplate", F.coalesce("n_boilerplate", F.lit(0)).cast("long"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.col("n_words") - F.col("n_boilerplate") < LEAST_LEFT * F.col("n_words")
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)


def cleaned(docs: DataFrame, **limits) -> DataFrame:
    """The documents that the rules keep, without their boilerplate lines, with the columns of docs; n_chars follows the text."""
    # The other columns travel in one, so that none clashes with a count.
    packed = docs.select(F.struct(F.lit(True).alias("_row"), *(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"), "text", "source")
    # Stored first: pushed below the counts, the filter would compute a count anew for each use.
    good = stored(judged(packed, **limits).select("document", "text", "boilerplate", "kept"), "judged-documents").where("kept")
    rest = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("boilerplate", _line_key(line)) | (F.trim(line, F.lit(WHITE)) == ""))
    good = good.withColumn("text", F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return good.select(*((own[c] if c in own else F.col("document")[c]).alias(c) for c in docs.columns))


def quality_by_document(spark, root: str) -> DataFrame:
    """What the quality rules count in each document, and whether they keep it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "n_boilerplate", "base_failed", "kept")
