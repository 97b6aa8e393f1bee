"""Input table schemas, feed layouts and model feature definitions.

A *customer* is a retailer, and a *series* is the weekly sales of one SKU at one customer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from shelfcast.errors import MissingColumnError

SERIES_KEY = ["customer", "sku"]
SERIES_WEEK_KEY = [*SERIES_KEY, "week_end"]

# Lookback periods for sales lags, rolling means and lagged promotion flags.
SALES_LAGS = (1, 2, 3, 4, 6, 12)
ROLLING_WINDOW_SIZES = (2, 3, 4, 6, 12)
PROMO_LAGS = (1, 2, 3)
LOOKBACK = max(*SALES_LAGS, *ROLLING_WINDOW_SIZES)

# Model features and their data types, in feature vector order.
FEATURE_TYPES = {
    **dict.fromkeys(
        ("week", "month", "quarter", "year", "weekofyear", "weekday"), "int"
    ),
    **{f"rolling_{size}": "double" for size in ROLLING_WINDOW_SIZES},
    **{f"lag_{lag}": "double" for lag in SALES_LAGS},
    "promo": "int",
    "discount": "double",
    **{f"promo_lag_{lag}": "int" for lag in PROMO_LAGS},
}
FEATURES = list(FEATURE_TYPES)

# Number of weeks to forecast, and number of most recent weeks held out for evaluation.
HORIZON = 12
HOLDOUT_WEEKS = 8


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


@dataclass(frozen=True)
class Table:
    """Schema definition for an input table.

    `optional` columns are read as null when missing from the source. `many_senders` marks tables whose files may
    have inconsistent schemas. For tables that can be stored as a spreadsheet, `row_order` names the column
    populated with the sheet's row number, and `date_cells` lists the date columns.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    many_senders: bool = False
    row_order: str | None = None
    date_cells: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    def require(self, actual_columns: Iterable[str], location: str) -> None:
        """Raise `MissingColumnError` if any required column is missing from `actual_columns`."""
        present_or_optional = {*actual_columns, *self.optional}
        missing = [name for name in self.columns if name not in present_or_optional]
        if missing:
            raise MissingColumnError(
                f"{self.name} at {location} lacks the column(s) {', '.join(missing)}"
            )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_FEED_METADATA_COLUMNS = {
    "row_seq": "bigint",
    "feed_id": "bigint",
    "received_at": "timestamp",
}
_TREE_NODE_TYPE = "struct<feature string, threshold double, low_child int, high_child int, leaf_value double>"

FEED_REGISTRY = Table(
    "feed_registry",
    {"feed_id": "bigint", **_string_columns("customer", "layout", "folder")},
    optional=("folder",),
)
FEED_TWO_CHANNEL = Table(
    "feed_two_channel",
    {
        **_FEED_METADATA_COLUMNS,
        **_string_columns(
            "sku", "week_end", "retail_units", "direct_units", "item_text"
        ),
    },
    optional=("item_text",),
    many_senders=True,
)
FEED_WEEK_END = Table(
    "feed_week_end",
    {
        **_FEED_METADATA_COLUMNS,
        **_string_columns("sku", "week_end", "net_units", "net_amount", "item_text"),
    },
    optional=("net_amount", "item_text"),
    many_senders=True,
)
FEED_WEEK_START = Table(
    "feed_week_start",
    {
        **_FEED_METADATA_COLUMNS,
        **_string_columns("sku", "week_start", "net_units", "item_text"),
    },
    optional=("item_text",),
    many_senders=True,
)
FEED_WORKBOOKS = Table(
    "feed_workbooks",
    {
        "file_id": "bigint",
        "feed_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "content": "binary",
    },
)
FEED_DATE_FORMATS = Table(
    "feed_date_formats", {"feed_id": "bigint", "date_format": "string"}
)
WORKBOOK_SENDERS = Table("workbook_senders", {"file": "string", "feed_id": "bigint"})
MASTER_HISTORY = Table(
    "master_history",
    {
        "row_seq": "bigint",
        "customer": "string",
        "sku": "string",
        "week_end": "date",
        "units": "bigint",
    },
)
PROMO_CALENDAR = Table(
    "promo_calendar",
    {
        "promo_seq": "bigint",
        **_string_columns(
            "sku",
            "start_date",
            "end_date",
            "map_price",
            "promo_price",
            "super_promo_price",
            "note",
        ),
    },
    optional=("super_promo_price", "note"),
    row_order="promo_seq",
    date_cells=("start_date", "end_date"),
)
STOCK_SNAPSHOTS = Table(
    "stock_snapshots",
    {"customer": "string", "sku": "string", "counted_on": "date", "on_hand": "bigint"},
)
LEAD_TIMES = Table(
    "lead_times", {"term_seq": "bigint", "customer": "string", "lead_days": "int"}
)
OPEN_ORDERS = Table(
    "open_orders",
    {
        "order_id": "bigint",
        **_string_columns("customer", "sku"),
        "due_on": "date",
        "units": "bigint",
    },
)
SAVED_MODEL = Table(
    "saved_model",
    {
        "tree_id": "bigint",
        "nodes": f"array<{_TREE_NODE_TYPE}>",
        "feature_order": "array<string>",
    },
    optional=("feature_order",),
)


@dataclass(frozen=True)
class FeedLayout:
    """A retailer feed format, defining its date column, unit columns and offset to the week-ending date."""

    name: str
    table: Table
    date_column: str
    unit_columns: tuple[str, ...]
    days_to_week_end: int = 0

    @property
    def needed_columns(self) -> tuple[str, ...]:
        return ("sku", self.date_column, *self.unit_columns)


TWO_CHANNEL = FeedLayout(
    "two_channel", FEED_TWO_CHANNEL, "week_end", ("retail_units", "direct_units")
)
WEEK_END = FeedLayout("week_end", FEED_WEEK_END, "week_end", ("net_units",))
# These retailers report the previous week's last day as `week_start`, so the offset is 7 days, not 6.
WEEK_START = FeedLayout(
    "week_start", FEED_WEEK_START, "week_start", ("net_units",), days_to_week_end=7
)
LAYOUTS = (TWO_CHANNEL, WEEK_END, WEEK_START)
UNIT_COLUMNS = sorted({name for layout in LAYOUTS for name in layout.unit_columns})

# Default workbook header for each column. Can be overridden in the session config.
HEADERS = {
    "sku": "SKU",
    "week_end": "Week End",
    "week_start": "Week Start",
    "net_units": "Net Units",
    "retail_units": "Retail Units",
    "direct_units": "Direct Units",
    "start_date": "Start Date",
    "end_date": "End Date",
    "map_price": "MAP",
    "promo_price": "PMAP",
    "super_promo_price": "Super PMAP",
    "note": "Note",
}
