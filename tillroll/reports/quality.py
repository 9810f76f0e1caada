"""Data-quality reports on raw export issues that would fail a load or be masked by cleaning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import TRANSACTION_PARSERS
from tillroll.functions.baskets import split_basket, piece_product_id
from tillroll.functions.numbers import is_plain_decimal, parse_money
from tillroll.operators import profiles
from tillroll.operators.combine import union_all
from tillroll.operators.constraints import find_orphan_keys, find_primary_key_violations
from tillroll.schemas import (
    AMERICAN_USERS,
    CARDS,
    COMPANIES,
    EUROPEAN_USERS,
    EXPORTS,
    PRODUCTS,
    TRANSACTIONS,
)
from tillroll.session import run_concurrently
from tillroll.sources.inputs import RawTables


def report_primary_key_violations(raw_tables: RawTables) -> DataFrame:
    """Report null or duplicate ids, with the total and distinct row counts for each."""
    tables = {
        "transactions": raw_tables[TRANSACTIONS.name],
        "companies": raw_tables[COMPANIES.name],
        "credit_cards": raw_tables[CARDS.name],
        "products": raw_tables[PRODUCTS.name],
        "all_users": _union_users(raw_tables),
    }

    def check_primary_key(df: DataFrame) -> DataFrame:
        return find_primary_key_violations(df, "id").select(
            F.col("id").cast("string").alias("key_value"), "row_count", "version_count"
        )

    spark = tables["transactions"].sparkSession
    reports = run_concurrently(
        spark, [partial(check_primary_key, df) for df in tables.values()]
    )
    return profiles.union_table_reports(dict(zip(tables, reports)))


def report_foreign_key_violations(raw_tables: RawTables) -> DataFrame:
    """Report referenced card, company and user ids that are missing from their parent tables."""
    users = _union_users(raw_tables)
    foreign_keys = [
        (TRANSACTIONS.name, "card_id", raw_tables[CARDS.name]),
        (TRANSACTIONS.name, "business_id", raw_tables[COMPANIES.name]),
        (TRANSACTIONS.name, "user_id", users),
        (CARDS.name, "user_id", users),
    ]
    return union_all(
        find_orphan_keys(
            raw_tables[child_table], column, parent_df.select("id").distinct()
        ).select(
            F.lit(child_table).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(column).cast("string").alias("missing_key"),
            "row_count",
        )
        for child_table, column, parent_df in foreign_keys
    )


def report_missing_required_values(raw_tables: RawTables) -> DataFrame:
    """Count the null and blank values in every required column."""
    return profiles.union_table_reports(
        {
            export.name: profiles.count_missing_values(
                raw_tables[export.name], export.required
            )
            for export in EXPORTS
        }
    )


def report_oversized_values(raw_tables: RawTables) -> DataFrame:
    """Count strings that exceed their column's maximum length and amounts that overflow."""
    amount = F.col("amount")
    # The shortest number that overflows, 100000000, has nine characters.
    may_overflow = (F.octet_length(amount) >= 9) & is_plain_decimal(amount)
    overflow_checks = {
        TRANSACTIONS.name: {"amount": may_overflow & parse_money(amount).isNull()}
    }
    return profiles.union_table_reports(
        {
            export.name: profiles.count_oversized_values(
                raw_tables[export.name],
                export.max_lengths,
                overflow_checks.get(export.name),
            )
            for export in EXPORTS
        }
    )


def report_unparseable_values(raw_transactions: DataFrame) -> DataFrame:
    """Count the timestamps, amounts and coordinates that cleaning coerces to null or zero."""
    parsed_columns = {
        name: parse(F.col(name)) for name, parse in TRANSACTION_PARSERS.items()
    }
    return profiles.count_unparseable_values(raw_transactions, parsed_columns)


def report_skipped_basket_tokens(
    raw_transactions: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """List basket tokens skipped by product reports, with reason, occurrences and row count."""
    tokens = F.transform(
        split_basket(F.col("product_ids")), lambda token: F.trim(token)
    )
    # Rows have no usable id, so explode each basket twice: as is to count occurrences, and
    # deduplicated to count rows.
    token_arrays = F.array(F.col("pieces"), F.array_distinct("pieces"))
    token_counts = (
        raw_transactions.select(tokens.alias("pieces"))
        .select(F.posexplode(token_arrays).alias("listing", "listed"))
        .select("listing", F.explode("listed").alias("piece"))
        .groupBy("piece")
        .agg(
            F.count_if(F.col("listing") == 0).alias("occurrences"),
            F.count_if(F.col("listing") == 1).alias("transaction_rows"),
        )
    )
    product_id = piece_product_id(F.col("piece"))
    reason = (
        F.when(F.col("piece") == "", "empty")
        .when(product_id.isNull(), "not_a_number")
        .otherwise("unknown_product")
    )
    # An anti join would be pushed below the aggregation and parse every token occurrence instead
    # of each distinct token once.
    return (
        token_counts.join(
            raw_products.select("id").distinct(), product_id == F.col("id"), "left"
        )
        .filter(F.col("id").isNull())
        .select("piece", reason.alias("reason"), "occurrences", "transaction_rows")
    )


def report_basket_lengths(transactions: DataFrame) -> DataFrame:
    """Report the number of baskets and their maximum length in bytes for each token count."""
    basket = F.col("product_ids")
    comma_count = F.octet_length(basket) - F.octet_length(F.replace(basket, F.lit(",")))
    return (
        transactions.filter(basket.isNotNull())
        .groupBy((comma_count + 1).alias("piece_count"))
        .agg(
            F.count("*").alias("basket_count"),
            F.max(F.octet_length(basket)).alias("max_bytes"),
        )
        .orderBy("piece_count")
    )


def _union_users(raw_tables: RawTables) -> DataFrame:
    return raw_tables[AMERICAN_USERS.name].unionByName(raw_tables[EUROPEAN_USERS.name])
