"""Backfill crawls: landed responses whose cursors form chains of hundreds of pages, without page numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.chains import chain_places
from hirelake.operators.dedup import latest_per_key
from hirelake.sources.api_pages import ENVELOPE, body_shape

#: Stands for the null cursor of a crawl's first page; no cursor is empty.
START = ""


def crawl_walk(responses: DataFrame) -> DataFrame:
    """The pages that each crawl's chain reaches: crawl_id, page_no, cursor, response_id and next_page.

    Of several usable responses to one cursor the latest counts.  Bodies take
    no part in the walk; only cursors and ids do.
    """
    usable = responses.where((F.col("status") == 200) & body_shape(F.col("body")).isNull())
    following = F.from_json("body", ENVELOPE)["pagination"]["next_page"]
    answers = usable.select(F.col("crawl_id").alias("chain"), F.coalesce("cursor", F.lit(START)).alias("node"), "requested_at", "response_id",
                            F.when(following != START, following).alias("next"))
    pages = latest_per_key(answers, ["chain", "node"], ["requested_at", "response_id"], ["response_id", "next"])
    links = pages.join(pages.select("chain", F.col("node").alias("next")), ["chain", "next"], "left_semi")
    starts = pages.where(F.col("node") == START).select("chain", "node")
    placed = chain_places(links, starts).join(pages, ["chain", "node"])
    return placed.select(F.col("chain").alias("crawl_id"), F.col("place").cast("int").alias("page_no"),
                         F.when(F.col("node") != START, F.col("node")).alias("cursor"), "response_id", F.col("next").alias("next_page"))


def resume_points(responses: DataFrame, walk: DataFrame) -> DataFrame:
    """For each interrupted crawl the cursor to go on from: (crawl_id, cursor), null for the first page.

    A crawl is interrupted when its last page names a next one that was never
    landed in a usable form, or when it has no usable first page.
    """
    last = walk.groupBy("crawl_id").agg(F.max_by("next_page", "page_no").alias("cursor"))
    crawls = responses.select("crawl_id").distinct().join(last.withColumn("walked", F.lit(True)), "crawl_id", "left")
    cut = crawls.where(F.col("walked").isNull() | F.col("cursor").isNotNull())
    return cut.join(walk.select("crawl_id", "cursor"), ["crawl_id", "cursor"], "left_anti").select("crawl_id", "cursor")


def crawled_postings(responses: DataFrame, walk: DataFrame, key) -> DataFrame:
    """Each crawl's postings once, from their first place on its chain; ``key`` gives an element's posting id."""
    data = F.posexplode(F.from_json("body", ENVELOPE)["data"]).alias("position", "payload")
    elements = walk.select("crawl_id", "page_no", "response_id").join(responses.select("response_id", "body"), "response_id").select("crawl_id", "page_no", data)
    named = elements.withColumn("id", key(F.col("payload"))).where("id is not null")
    firsts = named.groupBy("crawl_id", "id").agg(F.min_by(F.struct("page_no", "payload"), F.struct("page_no", "position")).alias("first"))
    return firsts.select("crawl_id", "id", "first.page_no", "first.payload")
