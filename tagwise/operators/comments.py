"""The comment feed: orders nobody commented on get a generated review.

Steps, all on Spark: pick the uncommented orders (two anti joins), draw an
optional seeded sample, build one prompt per order, ask a text model in
Arrow batches from the executors, extract the comment from each reply and
append the rows to the comments table.

The model client is a plain function from a pandas Series of prompts to a
Series of replies, called inside ``mapInPandas`` in batches of at most
``batch_rows`` prompts, so any HTTP client (with its own retries and rate
limits) plugs in without passing rows through the driver.  Replies are
written once to the shared folder before anything else reads them, so the
model is asked once per order even if later steps are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import utc_datetime_text
from tagwise.operators.orders import comment_text, latest_product, uncommented_orders
from tagwise.operators.sampling import random_limit_sample
from tagwise.session import write_shared
from tagwise.sinks.tables import checked_append, read_target

DEFAULT_PROMPT = (
    "Write a short, natural customer review for order %s. "
    'Answer with a JSON object of the form {"user_comment": "<review>"} and nothing else.'
)

REQUEST_PROMPT = (
    "Write a short, natural customer review with a %s opinion of this product: %s\n"
    'Answer with a JSON object of the form {"user_comment": "<review>"} and nothing else.'
)

COMMENT_COLUMNS = ["id", "order_id", "user_id", "user_comment", "ds", "ts"]


def comment_prompts(candidates: DataFrame, template: str = DEFAULT_PROMPT) -> DataFrame:
    """order_id, user_id and the prompt text for each candidate order."""
    return candidates.select("order_id", "user_id", F.format_string(template, F.col("order_id")).alias("prompt"))


def comment_requests(lines: DataFrame, comments: DataFrame, products: DataFrame, seed: int = 42, bad_share: float = 0.4) -> DataFrame:
    """One review request per order line nobody commented on, with the product's name in the prompt.

    Lines of products that the catalog lacks are left out; a product without a name is
    called by its id.  ``tone`` is 'bad' for about ``bad_share`` of the lines, drawn by a
    hash of the line and ``seed``, so that a rerun asks for the same reviews.
    """
    open_orders = uncommented_orders(lines, comments).select("order_id", F.col("user_id").alias("_buyer"))
    distinct = lines.dropDuplicates(["order_id", "line_no"]).select("order_id", "line_no", "user_id", "product_id")
    asked = distinct.join(open_orders, (distinct["order_id"] == open_orders["order_id"]) & F.col("user_id").eqNullSafe(F.col("_buyer")), "left_semi")
    names = latest_product(products, ["product_desc"]).select("product_id", F.substring("product_desc", 1, rules.EXPORT_TEXT_LIMIT).alias("product_name"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "order_id", "line_no"), F.lit(1_000_000))
    toned = asked.join(names, "product_id").withColumn("tone", F.when(drawn < int(bad_share * 1_000_000), "bad").otherwise("good"))
    prompt = F.format_string(REQUEST_PROMPT, "tone", F.coalesce("product_name", "product_id")).alias("prompt")
    return toned.select("order_id", "line_no", "user_id", "product_id", "product_name", "tone", prompt)


def ask_model(requests: DataFrame, reply_batch: Callable[[pd.Series], pd.Series], batch_rows: int = 32) -> DataFrame:
    """order_id, user_id, reply: ``reply_batch`` applied to the prompts in chunks."""
    size = max(1, int(batch_rows))

    def call(frames):
        for pdf in frames:
            for start in range(0, len(pdf), size):
                chunk = pdf.iloc[start:start + size]
                replies = pd.Series(reply_batch(chunk["prompt"].reset_index(drop=True)), dtype="object")
                yield pd.DataFrame(
                    {"order_id": chunk["order_id"].to_numpy(), "user_id": chunk["user_id"].to_numpy(), "reply": replies.to_numpy()}
                )

    return requests.mapInPandas(call, "order_id string, user_id string, reply string")


def comment_feed(lines: DataFrame, comments_table: str, reply_batch: Callable[[pd.Series], pd.Series],
                 sample_size: int | None = None, seed: int = 42, now_ms: int | None = None,
                 template: str = DEFAULT_PROMPT, batch_rows: int = 32) -> DataFrame:
    """Append a generated comment for every uncommented order; return the appended rows.

    ``comments_table`` is a Parquet table folder with ``COMMENT_COLUMNS``.
    With ``sample_size`` only that many candidates, drawn by ``seed``, are
    commented in this run.  New ids continue after the table's largest id.
    ``now_ms`` fixes the comment time (default: the time of the run).
    """
    spark = lines.sparkSession
    existing = read_target(spark, comments_table)
    candidates = uncommented_orders(lines, existing)
    if sample_size is not None:
        candidates = random_limit_sample(candidates, sample_size, ["order_id", "user_id"], seed)
    replies = write_shared(ask_model(comment_prompts(candidates, template), reply_batch, batch_rows), "comment-replies")
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    when = F.timestamp_millis(F.lit(int(now_ms))) if now_ms is not None else F.current_timestamp()
    rows = replies.select(
        (F.lit(int(top)) + 1 + F.monotonically_increasing_id()).alias("id"),
        "order_id",
        "user_id",
        comment_text(F.col("reply")).alias("user_comment"),
        utc_datetime_text(when).alias("ds"),
        F.unix_millis(when).alias("ts"),
    )
    if rows.limit(1).count() == 0:
        return rows
    return checked_append(rows, comments_table, COMMENT_COLUMNS)
