"""Source-to-target reconciliation of exported records against stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from tourledger.functions.parsing import parse_date, parse_money
from tourledger.model.exports import LAYOUTS
from tourledger.operators.cells import map_columns
from tourledger.operators.changes import count_differences
from tourledger.operators.lookups import get_traveler_names
from tourledger.sources.export_folder import export_records
from tourledger.sources.store import Location, Source, open_tables


def reconcile_credits(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Compare exported credits with stored ones and return those that are missing or extra.

    Credits are compared by traveler name, airline, amount, expiration date and ticket number, and
    duplicates are counted. The result is empty for a complete migration.
    """
    tables = open_tables(spark, source)
    layout = LAYOUTS["credits"]
    exported = export_records(spark, tables, exports, [layout.kind])
    records = exported.filter(col("export_kind") == layout.kind)
    airline = upper("airline").alias("airline")
    exported = map_columns(
        records, {c.target: c.header for c in layout.columns}
    ).select(
        col("traveler_id").alias("traveler_name"),
        airline,
        parse_money(col("amount")).alias("amount"),
        parse_date(col("expiration_date")).alias("expiration_date"),
        "mco_ticket_number",
    )
    stored = (
        tables[layout.table.name]
        .join(get_traveler_names(tables), "traveler_id", "left")
        .select(
            "traveler_name", airline, "amount", "expiration_date", "mco_ticket_number"
        )
    )
    differences = count_differences(
        exported, stored, ["exported_count", "stored_count"]
    )
    return differences.selectExpr(
        "*", "if(exported_count > stored_count, 'missing', 'extra') AS finding"
    )
