"""Schemas of the supported CSV feeds: header names, column names and types."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A mapping from CSV fields to a column. Multiple fields map to an integer array."""

    name: str
    kind: str
    headers: tuple[str, ...]
    optional: bool = False

    @property
    def is_array(self) -> bool:
        """Whether this column is built from multiple CSV fields."""
        return len(self.headers) > 1


@dataclass(frozen=True)
class Feed:
    """The schema of a CSV feed. ``key`` is the key column of its target table."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """Names of the typed columns."""
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        """All header names to read, in column order."""
        return [header for field in self.fields for header in field.headers]

    @property
    def needed_headers(self) -> list[str]:
        """Header names required in every file."""
        return [
            header
            for field in self.fields
            if not field.optional
            for header in field.headers
        ]


def _field(
    name: str, data_type: str, header: str | None = None, optional: bool = False
) -> Field:
    return Field(name, data_type, (header or name,), optional)


RECEIPTS = Feed(
    "receipts",
    "entry_id",
    (
        _field("invoice_id", "string", "Invoice ID"),
        _field("branch", "string", "Branch"),
        _field("city", "string", "City"),
        _field("customer_type", "string", "Customer type"),
        _field("gender", "string", "Gender"),
        _field("product_line", "string", "Product line"),
        _field("unit_price", "double", "Unit price"),
        _field("quantity", "bigint", "Quantity"),
        _field("tax_5pct", "double", "Tax 5%"),
        _field("total", "double", "Total"),
        _field("date_text", "string", "Date"),
        _field("sale_time", "string", "Time"),
        _field("payment", "string", "Payment"),
        _field("cogs", "double"),
        _field("gross_margin_pct", "double", "gross margin percentage"),
        _field("gross_income", "double", "gross income"),
        _field("rating", "double", "Rating"),
    ),
)

PATIENTS = Feed(
    "patients",
    "patient_id",
    (
        _field("gender", "string"),
        _field("age", "double"),
        _field("hypertension", "int"),
        _field("heart_disease", "int"),
        _field("ever_married", "string"),
        _field("work_type", "string"),
        _field("residence_type", "string", "Residence_type"),
        _field("avg_glucose_level", "double"),
        _field("bmi", "double"),
        _field("smoking_status", "string"),
        _field("stroke", "int", optional=True),
    ),
)

TWEETS = Feed(
    "tweets",
    "tweet_id",
    (
        _field("tweet_id", "bigint", "id"),
        _field("keyword", "string"),
        _field("location", "string"),
        _field("text", "string"),
        _field("target", "int", optional=True),
    ),
)

DIGITS = Feed(
    "digits",
    "image_id",
    (
        _field("label", "int", optional=True),
        Field("pixels", "int", tuple(f"pixel{i}" for i in range(28 * 28))),
    ),
)

FEEDS = {feed.name: feed for feed in (RECEIPTS, PATIENTS, TWEETS, DIGITS)}
