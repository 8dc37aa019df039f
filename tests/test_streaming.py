"""Streaming jobs end where the batch jobs over the whole table are."""

from compare import assert_same, assert_same_frames, duck, rows_of
from shopstage import jobs
from shopstage.session import fresh_dir
from shopstage.sqlfiles import read_sql
from shopstage.streaming.delivery_status import stream_delivery_status
from shopstage.streaming.hourly_orders import stream_hourly_new_orders
from shopstage.streaming.order_lines import stream_order_line_items


def test_delivery_status_stream_equals_batch_report(spark, sf001):
    out = stream_delivery_status(spark, sf001)
    assert_same(out, sf001, read_sql("shopstage.plans.analytics", "latest_delivery_status"))


def test_delivery_status_stream_resumes_without_double_counting(spark, sf001):
    target = fresh_dir(spark, "test-resume")
    ckpt = f"{target}/_ckpt"
    first = rows_of(stream_delivery_status(spark, sf001, target, ckpt))
    again = rows_of(stream_delivery_status(spark, sf001, target, ckpt))
    assert sorted(first) == sorted(again)


def test_hourly_new_orders_counts_each_order_once(spark, sf001):
    out = stream_hourly_new_orders(spark, sf001)
    _, want = duck(sf001, """
        SELECT split_part(source_table, '_', 1), split_part(source_table, '_', 2),
               date_trunc('hour', created_at), count(DISTINCT (source_table, id))
        FROM order_feed
        WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
          AND lower(source_table) NOT LIKE '%googleanalytics%'
        GROUP BY ALL""")
    got = sorted(rows_of(out))
    assert got == sorted(rows_of(out.sparkSession.createDataFrame(
        want, "brand string, store string, hour timestamp_ntz, new_orders bigint")))


def test_order_lines_stream_equals_batch_build(spark, sf001):
    out = stream_order_line_items(spark, sf001)
    full = jobs.build_order_line_items(spark, sf001)
    assert_same_frames(out.select(*full.columns), full)


def test_streams_resume_across_arriving_load_files(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    cut = feed.approxQuantile("_loader_batch_runtime", [0.6], 0.0)[0]
    landing = fresh_dir(spark, "test-landing")
    target = fresh_dir(spark, "test-landing-target")
    ckpt = f"{target}/_ckpt"
    feed.where(feed._loader_batch_runtime < cut).write.parquet(f"{landing}/first")
    first = stream_order_line_items(spark, sf001, target, ckpt, feed_dir=f"{landing}/first").count()
    assert first > 0
    # A second load file arrives; the same stream resumes and takes only the new rows.
    later = feed.where(feed._loader_batch_runtime >= cut)
    later.write.parquet(f"{landing}/second")
    for f in spark.read.parquet(f"{landing}/second").inputFiles():
        spark.read.parquet(f).write.mode("append").parquet(f"{landing}/first")
    out = stream_order_line_items(spark, sf001, target, ckpt, feed_dir=f"{landing}/first")
    full = jobs.build_order_line_items(spark, sf001)
    assert_same_frames(out.select(*full.columns), full)
