"""Tables as text lines that a relational database's bulk load reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The database's names of the shop's tables, parents before children.
DATABASE_NAMES = {
    "customers": "musteri",
    "categories": "kategori",
    "sellers": "satici",
    "products": "urun",
    "shop_orders": "siparis",
    "order_lines": "siparis_detay",
}
NULL = "\\N"
# What text may not hold as it is, the escape character first.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def field_text(column: Column, dtype: T.DataType) -> Column:
    """A value as the load expects it: plain numbers, times with six decimals, escaped text, \\N for null."""
    if isinstance(dtype, T.StringType):
        text = column
        for plain, escaped in ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
    elif isinstance(dtype, T.TimestampNTZType):
        # The cast leaves out closing zeros of the fraction, and knows no time zone.
        whole = column.cast("string")
        text = F.concat(F.substring(whole, 1, 19), F.lit("."), F.rpad(F.substring(whole, 21, 6), 6, "0"))
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(NULL))


def load_lines(df: DataFrame) -> DataFrame:
    """id, and the row as one line: its values in column order with a tab between neighbours."""
    return df.select("id", F.concat_ws("\t", *[field_text(F.col(f.name), f.dataType) for f in df.schema.fields]).alias("line"))
