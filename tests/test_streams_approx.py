"""Streams equal their batch result whatever the split and across a restart;
approximate aggregates meet their accuracy bounds against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.operators import approx, web
from lakemart.session import read_input
from lakemart.streaming import incremental
from tests.helpers import bag


def _split_log(df, folder, order_col, parts, first, last):
    """Write parts ``first``..``last`` of ``df`` cut into ``parts`` slices in
    ``order_col`` order, one folder (and one micro-batch) each."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(first, last + 1):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:03d}"))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(os.path.join(folder, "*"))


def test_hourly_views_stream_equals_batch_across_restart(spark, small_dir, tmp_root):
    actions = read_input(spark, small_dir, "site_actions")
    log = os.path.join(tmp_root, "log")
    counted, late, ckpt = (os.path.join(tmp_root, x) for x in ("counted", "late", "ckpt"))
    handler = incremental.hourly_page_views_handler(counted, late)
    # the first run sees two of four slices and stops
    _split_log(actions, log, "load_ts", 4, 1, 2)
    incremental.run_available(_stream(spark, log, actions.schema), handler, ckpt)
    # the rest arrives later; the restart resumes from the checkpoint
    _split_log(actions, log, "load_ts", 4, 3, 4)
    incremental.run_available(_stream(spark, log, actions.schema), handler, ckpt)
    # a further run over the same files adds nothing
    incremental.run_available(_stream(spark, log, actions.schema), handler, ckpt)
    streamed = incremental.hourly_page_views(spark, counted)
    views = web.distinct_actions(actions, ("site_id", "visit_id", "event_kind", "action_ts", "load_ts")).where(web.is_view())
    lag = F.unix_micros("load_ts") - F.unix_micros("action_ts")
    batch = (
        views.where(~(lag > 24 * 3600 * 1_000_000))
        .groupBy("site_id", F.date_trunc("hour", "action_ts").alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("views"), F.count_distinct("visit_id").cast("bigint").alias("visits"))
    )
    assert bag(streamed.collect()) == bag(batch.collect())
    # late goals, events and downloads are set aside as well
    set_aside = spark.read.parquet(late).select("action_id")
    assert bag(set_aside.collect()) == bag(actions.where(lag > 24 * 3600 * 1_000_000).select("action_id").distinct().collect())


def test_distinct_sketch_bounds(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 40).alias("g"), (F.col("id") * 7919 % 150_001).alias("v"))
    df = df.union(spark.range(0, 90).select(F.lit(99).alias("g"), F.col("id").alias("v")))
    got = df.groupBy("g").agg(approx.approx_distinct("v").alias("est"), F.count_distinct("v").alias("exact")).collect()
    for r in got:
        if r["exact"] < 100:
            assert r["est"] == r["exact"]
        else:
            assert abs(r["est"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_exact_for_small_groups(spark):
    vals = [5, 1, 9, 3, 3, 7, 2]
    df = spark.createDataFrame([(v,) for v in vals], "x int")
    q = df.agg(approx.quantiles("x", [0.5, 0.9]).alias("q")).collect()[0]["q"]
    s = sorted(vals)
    assert q == [s[-(-len(s) * 5 // 10) - 1], s[-(-len(s) * 9 // 10) - 1]]


def test_top_k_matches_exact_ranking(spark):
    rows = [("a", f"u{i}", (i * 37) % 101) for i in range(300)] + [("b", "u1", 5)]
    df = spark.createDataFrame(rows, "g string, item string, score long")
    top = approx.top_k_per_group(df, "g", "item", "score", 10).collect()
    exact = sorted([r for r in rows if r[0] == "a"], key=lambda r: (-r[2], r[1]))[:10]
    got = sorted([(r["g"], r["item"], r["score"]) for r in top if r["g"] == "a"], key=lambda r: (-r[2], r[1]))
    assert got == exact
    assert [r["rank"] for r in top if r["g"] == "b"] == [1]


def test_daily_unique_estimates_on_data(spark, small_dir):
    from lakemart.plans import web as jobs

    est = jobs.approx_daily_unique_visitors(spark, small_dir)
    actions = read_input(spark, small_dir, "site_actions")
    exact = actions.groupBy("visit_day", web.site_area().alias("site_area")).agg(
        F.count_distinct("visitor_id").alias("xv"), F.count_distinct("visit_id").alias("xs")
    )
    rows = est.join(exact, ["visit_day", "site_area"]).collect()
    assert len(rows) == est.count() == exact.count()
    for r in rows:
        for e, x in ((r["visitors"], r["xv"]), (r["visits"], r["xs"])):
            assert e == x if x < 100 else abs(e - x) <= 0.1 * x


def test_rank_within_splits_a_hot_key(spark):
    from lakemart.operators.relational import asc, desc, rank_within

    hot = spark.range(0, 20_000).select(F.lit("hot").alias("k"), (F.col("id") % 997).alias("v"), F.col("id").alias("w"))
    cold = spark.range(0, 50).select(F.concat(F.lit("c"), (F.col("id") % 5).cast("string")).alias("k"), F.col("id").alias("v"), F.col("id").alias("w"))
    nulls = spark.createDataFrame([(None, 1, 1), (None, None, 2)], "k string, v long, w long")
    df = hot.unionByName(cold).unionByName(nulls)
    # keep small partitions apart so that the hot key really spans several, and compute each shuffle anew
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.exchange.reuse")
    old = {key: spark.conf.get(key) for key in keys}
    for key in keys:
        spark.conf.set(key, "false")
    try:
        ranked = df.repartitionByRange(F.col("k"), F.col("v").desc_nulls_last(), F.col("w"))
        spans = ranked.where(F.col("k") == "hot").select(F.spark_partition_id()).distinct().count()
        got = rank_within(df, ["k"], [desc("v"), asc("w")]).collect()
    finally:
        for key in keys:
            spark.conf.set(key, old[key])
    assert spans > 1
    expected = df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last(), F.col("w").asc_nulls_last())),
    )
    assert bag(got) == bag(expected.collect())


def test_feed_streams_equal_batch_jobs(spark, small_dir):
    from lakemart.plans import streams, topics

    assert bag(streams.topic_to_raw_stream(spark, small_dir).collect()) == bag(topics.topic_to_raw(spark, small_dir).collect())
    assert bag(streams.raw_to_curated_stream(spark, small_dir).collect()) == bag(topics.raw_to_curated(spark, small_dir).collect())


def test_campaign_hits_stream_equals_batch(spark, small_dir):
    from lakemart.plans import streams

    streamed = streams.live_campaign_hits_stream(spark, small_dir)
    sends = read_input(spark, small_dir, "mail_sends").distinct()
    dels = read_input(spark, small_dir, "mail_deliveries").select(
        "delivery_id", F.col("tracking_url_id").alias("url_id"), "click_type"
    ).distinct()
    batch = (
        sends.join(dels, ["delivery_id", "url_id"], "left")
        .groupBy("delivery_id", F.date_trunc("hour", "logged_at").alias("hour"), "click_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("hits"), F.count_distinct("recipient_id").cast("bigint").alias("recipients"))
    )
    assert bag(streamed.collect()) == bag(batch.collect())


def test_curation_stream_over_several_batches_equals_batch(spark, small_dir, tmp_root):
    from lakemart.plans import topics as topic_jobs
    from lakemart.streaming import feeds

    sv = read_input(spark, small_dir, "schema_versions")
    paths = topic_jobs.ConsumerPaths.under(os.path.join(tmp_root, "consumer"))
    topic_jobs.consume_to_raw(spark, read_input(spark, small_dir, "topic_messages"), sv, paths)
    raw = spark.read.parquet(paths.raw).drop("run")
    log = os.path.join(tmp_root, "rawlog")
    _split_log(raw, log, "offset", 3, 1, 3)
    curated = os.path.join(tmp_root, "curated")
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "1").parquet(os.path.join(log, "*"))
    feeds.curation_stream(stream, "users", sv, curated)
    batch = topic_jobs.curate_feed(spark, "users", raw, sv, os.path.join(tmp_root, "batch"))
    assert len(batch.names()) == 7
    for name in batch.names():
        table = topic_jobs.curated_table(batch, name).drop("loaded_at")
        streamed = feeds.curated_view(spark, curated, name, topic_jobs.RUN_CLOCK).drop("loaded_at")
        assert bag(streamed.select(*table.columns).collect()) == bag(table.collect()), name
