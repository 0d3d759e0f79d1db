"""Validate and ingest new accounts, enforcing the constraints of the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, greatest, lit, nullif, when

from tillworks.operators.integrity import (
    assign_ids,
    get_max_id,
    null_columns,
    reject_key_conflicts,
)
from tillworks.schema import SENT_ORDER, USERS
from tillworks.sources.messages import deduplicate_messages
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, scratch_scope
from tillworks.storage.warehouse import Warehouse

_ADMISSIONS_TABLE = "user_admissions"
_QUARANTINE_TABLE = "user_quarantine"


def assign_user_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the next available ids to incoming accounts that have none, in send order."""
    shop = Shop(spark, source)
    messages = shop.table("incoming_users").select(*SENT_ORDER, "id")
    max_id = get_max_id(shop.table(USERS.name), messages)
    return assign_ids(deduplicate_messages(messages), SENT_ORDER, max_id).select(
        "message_id", col("id").alias("user_id"), "assigned"
    )


def user_intake(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Append valid incoming accounts to the users table and return each message's outcome.

    Outcomes are persisted first, in ``user_admissions`` and ``user_quarantine``, and each message
    is processed only once. Accepted accounts missing from the users table are then appended, so a
    rerun completes an interrupted load without creating duplicates.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    warehouse.seed({USERS.name: shop.table(USERS.name)})
    users = warehouse.read(USERS.name)
    messages = shop.table("incoming_users")
    pending = deduplicate_messages(messages)
    if _ADMISSIONS_TABLE in warehouse:
        pending = pending.join(_read_outcomes(warehouse), "message_id", "left_anti")

    with scratch_scope(spark):
        validated = materialize(_with_rejection_reason(pending, users))
        accepted = validated.where("reason IS NULL").drop("reason")
        rejected = validated.where("reason IS NOT NULL")
        outputs = {
            _ADMISSIONS_TABLE: assign_ids(
                accepted, SENT_ORDER, get_max_id(users, messages)
            ),
            _QUARANTINE_TABLE: rejected.withColumnRenamed("reason", "outcome"),
        }
        warehouse.publish(
            {name: warehouse.stage_append(name, outputs[name]) for name in outputs}
        )
    warehouse.append(
        USERS.name, warehouse.read(_ADMISSIONS_TABLE).join(users, "id", "left_anti")
    )
    return _read_outcomes(warehouse)


def _with_rejection_reason(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``reason``, the first check that a message fails, or null if it passes them all."""
    text_fields = [field for field in USERS.fields if field.max_length]
    too_long = greatest(
        *(char_length(field.name) > field.max_length for field in text_fields)
    )
    reason = when(null_columns(USERS.columns[1:]) != "", "NULL_VALUE").when(
        too_long, "TOO_LONG"
    )
    validated = messages.withColumns({"id": nullif("id", lit(0)), "reason": reason})
    validated = materialize(
        reject_key_conflicts(
            materialize(validated), users, "id", SENT_ORDER, "ID_TAKEN"
        )
    )
    return reject_key_conflicts(validated, users, "email", SENT_ORDER, "EMAIL_TAKEN")


def _read_outcomes(warehouse: Warehouse) -> DataFrame:
    accepted = warehouse.read(_ADMISSIONS_TABLE).select(
        "message_id", lit("ADDED").alias("outcome"), col("id").alias("user_id")
    )
    rejected = warehouse.read(_QUARANTINE_TABLE).select("message_id", "outcome")
    return accepted.unionByName(rejected, allowMissingColumns=True)
