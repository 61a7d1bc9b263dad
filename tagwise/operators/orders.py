"""Order feed operators: buyer and product lookup, enrichment, export text,
revenue, the uncommented-order anti join and comment extraction.

Lookups are equi-joins the optimizer plans by size: a small dimension is
broadcast when its measured size is under the session's broadcast threshold
(adaptive execution re-checks it at run time), otherwise both sides shuffle
and adaptive skew handling splits a hot buyer or bestseller product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import epoch_millis_from_mixed, utc_datetime_text, whole_json_object

USER_COLUMNS = ["user_id", "id", "uname", "phone_num", "birthday", "gender", "address", "ts"]


def latest_by(df: DataFrame, key: str, order_cols: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_cols``.

    ``max_by`` over a struct is a partial aggregate, so repeated keys shrink
    on the map side before the shuffle.
    """
    columns = columns or [c for c in df.columns if c != key]
    picked = F.max_by(F.struct(*columns), F.struct(*order_cols)).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def user_dump_latest(users: DataFrame) -> DataFrame:
    """Current row per user id: latest ``ts``, then larger ``id``."""
    return latest_by(users, "user_id", ["ts", "id"], [c for c in USER_COLUMNS if c != "user_id"]).select(*USER_COLUMNS)


def latest_product(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One catalog row per product_id (the largest ``id``), null ids left out.

    ``columns`` limits the carried columns, so the scan reads only those.
    """
    p = products.filter(F.col("product_id").isNotNull())
    return latest_by(p, "product_id", ["id"], columns or [c for c in p.columns if c != "product_id"])


def order_event_time(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add event_time, ds (UTC text) and ts_ms from mixed seconds / milliseconds."""
    ms = epoch_millis_from_mixed(F.col(ts_col))
    return df.withColumn("ts_ms", ms).withColumn("event_time", F.timestamp_millis(F.col("ts_ms"))).withColumn(
        "ds", utc_datetime_text(F.col("event_time"))
    )


def _first_or(value, values, default):
    first = F.try_element_at(values, F.lit(1))
    return F.coalesce(value, first, F.lit(default))


def order_detail_enrich(lines: DataFrame, users: DataFrame, products: DataFrame, dedupe: bool = True) -> DataFrame:
    """One detail row per distinct order line whose product exists.

    ``users`` is the raw dump (its latest row per user is taken) and
    ``products`` the raw catalog (its largest id per product_id is taken).
    Buyers missing from the dump get the default buyer; missing color and
    size fall back to the first listed value, then to fixed defaults.
    """
    d = rules.DEFAULT_BUYER
    l = lines.dropDuplicates(["order_id", "line_no"]) if dedupe else lines
    prod = latest_product(products, [
        "product_link", "item_id", "material", "sale_amount", "product_desc",
        "is_online_sales", "color_list", "size_list", "recommendations_product_id",
    ])
    # the dump's current row per user, carrying only the buyer fields used here
    buyers = latest_by(users, "user_id", ["ts", "id"], ["uname", "phone_num", "address"]).select(
        F.col("user_id").alias("_buyer_id"), "uname", "phone_num", "address"
    )
    j = l.join(prod, on="product_id", how="inner").join(buyers, l["user_id"] == F.col("_buyer_id"), "left")
    known = F.col("_buyer_id").isNotNull()
    return j.select(
        "order_id",
        "line_no",
        F.when(known, F.col("user_id")).otherwise(F.lit(d["user_id"])).alias("user_id"),
        F.when(known, F.col("uname")).otherwise(F.lit(d["user_name"])).alias("user_name"),
        F.when(known, F.col("phone_num")).otherwise(F.lit(d["phone_number"])).alias("phone_number"),
        "product_link",
        "product_id",
        _first_or(F.col("color"), F.col("color_list"), rules.DEFAULT_COLOR).alias("color"),
        _first_or(F.col("size"), F.col("size_list"), rules.DEFAULT_SIZE).alias("size"),
        "item_id",
        "material",
        "sale_num",
        "sale_amount",
        (F.col("sale_num").cast("decimal(10,0)") * F.col("sale_amount")).cast("decimal(18,2)").alias("total_amount"),
        F.col("product_desc").alias("product_name"),
        "is_online_sales",
        F.when(known, F.col("address")).otherwise(F.lit(d["shipping_address"])).alias("shipping_address"),
        F.col("recommendations_product_id").alias("recommendations_product_ids"),
        F.timestamp_millis(epoch_millis_from_mixed(F.col("created_ts"))).alias("event_time"),
    )


EXPORT_COLUMNS = [
    "line_no", "order_id", "user_id", "user_name", "phone_number", "product_link", "product_id", "color", "size",
    "item_id", "material", "sale_num", "sale_amount", "total_amount", "product_name", "is_online_sales",
    "shipping_address", "recommendations_product_ids", "ds", "ts",
]


def order_export_format(detail: DataFrame, text_limit: int = rules.EXPORT_TEXT_LIMIT,
                        recs_limit: int = rules.EXPORT_RECOMMENDATIONS_LIMIT) -> DataFrame:
    """Flatten detail rows into the export table's text columns."""

    def cut(c, n):
        return F.substring(F.col(c), 1, n)

    return detail.select(
        "line_no",
        "order_id",
        "user_id",
        "user_name",
        "phone_number",
        cut("product_link", text_limit).alias("product_link"),
        "product_id",
        "color",
        "size",
        "item_id",
        "material",
        F.col("sale_num").cast("string").alias("sale_num"),
        F.col("sale_amount").cast("string").alias("sale_amount"),
        F.col("total_amount").cast("string").alias("total_amount"),
        cut("product_name", text_limit).alias("product_name"),
        F.when(F.col("is_online_sales"), "1").otherwise("0").alias("is_online_sales"),
        cut("shipping_address", text_limit).alias("shipping_address"),
        F.substring(F.array_join("recommendations_product_ids", ","), 1, recs_limit).alias("recommendations_product_ids"),
        utc_datetime_text(F.col("event_time")).alias("ds"),
        F.unix_millis(F.col("event_time")).cast("string").alias("ts"),
    )


def user_revenue(detail: DataFrame) -> DataFrame:
    """Per buyer: distinct orders, items and exact decimal revenue."""
    return detail.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("sale_num").cast("bigint")).alias("items"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
    )


def uncommented_orders(lines: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (order_id, user_id) with no comment on the order and none by the user.

    Both tests are null-safe anti joins against the distinct commented keys,
    which are far fewer than the orders.
    """
    orders = lines.select("order_id", "user_id").distinct()
    by_order = comments.select(F.col("order_id").alias("_c_order")).distinct()
    by_user = comments.select(F.col("user_id").alias("_c_user")).distinct()
    kept = orders.join(by_order, orders["order_id"].eqNullSafe(by_order["_c_order"]), "left_anti")
    return kept.join(by_user, kept["user_id"].eqNullSafe(by_user["_c_user"]), "left_anti")


def comment_text(reply) -> F.Column:
    """The ``user_comment`` of a JSON-object reply, else the reply itself.

    A JSON string is decoded, JSON null gives null and any other value its
    compact JSON text; text that is not a JSON object with that key passes
    through unchanged.
    """
    keys = F.json_object_keys(whole_json_object(reply))
    has = F.coalesce(F.array_contains(keys, F.lit("user_comment")), F.lit(False))
    value = F.from_json(reply, "user_comment string").getField("user_comment")
    return F.when(has, value).otherwise(reply)


def comment_extract(comments: DataFrame, reply_col: str = "reply") -> DataFrame:
    """id, order_id, user_id, user_comment, ds, ts per comment row."""
    return comments.select("id", "order_id", "user_id", comment_text(F.col(reply_col)).alias("user_comment"), "ds", "ts")


def order_log_summary(events: DataFrame) -> DataFrame:
    """Per order: log count, payments, searches, time span and devices."""
    e = order_event_time(events.filter(F.col("order_id").isNotNull()))
    return e.groupBy("order_id").agg(
        F.count("*").alias("logs"),
        F.count_if(F.col("log_type") == "payment").alias("payments"),
        F.count_if(F.col("log_type") == "search").alias("searches"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count_distinct("userkey").alias("devices"),
    )
