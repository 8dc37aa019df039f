"""Erasing the personal data of customers who asked for it from the raw feeds.

A row is a customer's if it holds their id or one of their emails.  Such rows are kept with
their ids, money and times; what names or reaches a person becomes null, however deeply nested.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shopstage.operators.joins import small_side
from shopstage.session import stored
from shopstage.sources.feeds import read_table

#: Fields that hold a person's data in whatever record they stand.
PERSONAL = {"first_name", "last_name", "email", "contact_email", "phone", "address1", "address2",
            "latitude", "longitude", "browser_ip", "note"}
#: Records of the store's own, not of a person.
BUSINESS = {"assigned_location"}

#: Where each feed holds customer ids and emails.
OWNERS = {
    "customer_feed": ("id", "email"),
    "customer_address_feed": ("customer_id", None),
    "order_feed": ("customer.id", "email"),
    "checkout_feed": (None, "email"),
    "gift_card_feed": ("customer_id", None),
    "fulfillment_order_feed": (None, "destination.email"),
}


def _is_personal(field: str, record: StructType, path: str) -> bool:
    """Whether a field names or reaches a person.  ``name`` does so beside a last name;
    elsewhere it is that of an order or a product.  Note attributes are notes too."""
    return (field in PERSONAL or (field == "name" and "last_name" in record.names)
            or (field == "value" and path == "note_attributes"))


def _holds_personal(kind: DataType, path: str) -> bool:
    if isinstance(kind, ArrayType):
        return _holds_personal(kind.elementType, path)
    return isinstance(kind, StructType) and path not in BUSINESS and any(
        _is_personal(f.name, kind, path) or _holds_personal(f.dataType, f.name) for f in kind)


def _erased(value: Column, kind: DataType, path: str) -> Column:
    """``value`` with every personal field inside it set to null."""
    if not _holds_personal(kind, path):
        return value
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _erased(x, kind.elementType, path))
    fields = [(F.lit(None).cast(f.dataType) if _is_personal(f.name, kind, path) else _erased(value[f.name], f.dataType, f.name)).alias(f.name)
              for f in kind]
    return F.when(value.isNotNull(), F.struct(*fields))


def _left_over(value: Column, kind: DataType, path: str) -> Column:
    """Whether a personal field inside ``value`` is not null."""
    if not _holds_personal(kind, path):
        return F.lit(False)
    if isinstance(kind, ArrayType):
        return F.coalesce(F.exists(value, lambda x: _left_over(x, kind.elementType, path)), F.lit(False))
    return reduce(Column.__or__, [value[f.name].isNotNull() if _is_personal(f.name, kind, path) else _left_over(value[f.name], f.dataType, f.name)
                                  for f in kind])


def _comparable(email: Column) -> Column:
    trimmed = F.lower(F.trim(email))
    return F.when(trimmed != "", trimmed)


def _values(feed: DataFrame, path: str, emails: bool) -> Column:
    """The ids or emails at ``path`` of a row, as an array."""
    nested = isinstance(feed.schema[path.split(".")[0]].dataType, ArrayType)
    found = F.col(path) if nested else F.array(F.col(path))
    return F.transform(found, _comparable) if emails else found


def _marked(feed: DataFrame, path: str, wanted: DataFrame, name: str, emails: bool = False) -> DataFrame:
    """``feed`` with the flag ``name`` on rows that hold one of the ``wanted`` values at ``path``.

    Rows are matched by the whole array of their values, so none is repeated or regrouped."""
    keys = feed.select(_values(feed, path, emails).alias(f"{name}_key")).distinct()
    hits = (keys.withColumn("wanted", F.explode(f"{name}_key")).join(small_side(wanted.toDF("wanted")), "wanted", "left_semi")
            .select(f"{name}_key").distinct().withColumn(name, F.lit(True)))
    return (feed.withColumn(f"{name}_key", _values(feed, path, emails)).join(small_side(hits), f"{name}_key", "left")
            .drop(f"{name}_key"))


def erase_feed(feed: DataFrame, target: str, id_path: str | None, ids: DataFrame,
               email_path: str | None, emails: DataFrame) -> tuple[int, int]:
    """Write ``feed`` to the new folder ``target`` with its customers' personal data erased.

    ``ids`` and ``emails`` (trimmed, in lower case) have one column each.  Returns the number
    of all rows and of erased ones.  Both are counted during the write, which also checks that
    no erased row keeps a personal value and fails otherwise."""
    columns, marked, flags = feed.columns, feed, []
    if id_path:
        marked, flags = _marked(marked, id_path, ids, "__by_id"), ["__by_id"]
    if email_path:
        marked, flags = _marked(marked, email_path, emails, "__by_email", emails=True), [*flags, "__by_email"]
    theirs = F.coalesce(*flags, F.lit(False))
    row = feed.schema
    erased = {f.name: F.when(theirs, F.lit(None).cast(f.dataType) if _is_personal(f.name, row, "") else _erased(F.col(f.name), f.dataType, f.name))
              .otherwise(F.col(f.name)) for f in row if _is_personal(f.name, row, "") or _holds_personal(f.dataType, f.name)}
    kept = reduce(Column.__or__, [F.col(f.name).isNotNull() if _is_personal(f.name, row, "") else _left_over(F.col(f.name), f.dataType, f.name)
                                  for f in row if f.name in erased], F.lit(False))
    seen = Observation()
    (marked.withColumn("__theirs", theirs).withColumns(erased)
     .observe(seen, F.count("*").alias("rows"), F.count_if("__theirs").alias("erased"), F.count_if(F.col("__theirs") & kept).alias("kept"))
     .select(*columns).write.parquet(target))
    if seen.get["kept"]:
        raise RuntimeError(f"{seen.get['kept']} erased rows in {target} keep personal values")
    return seen.get["rows"], seen.get["erased"]


def erase_customers(spark: SparkSession, data_dir: str, target_dir: str, customer_ids: DataFrame) -> DataFrame:
    """Write every raw feed that holds customers anew to ``target_dir``, without the personal
    data of ``customer_ids`` (one column), and return ``(feed, rows, erased_rows)``.

    All raw tables and versions count.  A customer's emails are those of all their rows in the
    customer feed; emails compare trimmed and in lower case, and blank ones match nobody."""
    ids = stored(customer_ids.toDF("id").where("id IS NOT NULL").distinct(), "erasure-ids")
    emails = stored(read_table(spark, data_dir, "customer_feed").join(small_side(ids), "id", "left_semi")
                    .select(_comparable(F.col("email")).alias("email")).where("email IS NOT NULL").distinct(), "erasure-emails")
    counts = [(name, *erase_feed(read_table(spark, data_dir, name), f"{target_dir.rstrip('/')}/{name}.parquet", id_path, ids, email_path, emails))
              for name, (id_path, email_path) in OWNERS.items()]
    return spark.createDataFrame(counts, "feed string, rows bigint, erased_rows bigint")
