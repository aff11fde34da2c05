"""Column lists and Spark schemas of the picking log, the staging table and the star."""

from pyspark.sql import types as T

# The 18 columns of the raw picking log, as exported by the warehouse system.
RAW_COLUMNS = (
    "area", "warehouse", "calday", "calweek", "calmonth", "calyear", "picker",
    "location", "product_id", "collli_id", "wm_tapos", "wm_vltyp", "volume",
    "wm_vsola", "start_time", "finish_time", "wm_srsrc", "wm_qdocno",
)

# Raw columns that carry no analytical value and are dropped by cleaning.
DROPPED_COLUMNS = (
    "area", "warehouse", "calweek", "calmonth", "calyear", "wm_tapos",
    "wm_srsrc", "wm_qdocno",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

DECIMAL = T.DecimalType(28, 10)

# The typed 16-column staging table.
STAGING_SCHEMA = T.StructType([
    T.StructField("location", T.StringType(), True),
    T.StructField("volume", DECIMAL, True),
    T.StructField("picker", T.StringType(), True),
    T.StructField("calday", T.TimestampNTZType(), True),
    T.StructField("collli_id", T.StringType(), True),
    T.StructField("start_time", T.TimestampNTZType(), True),
    T.StructField("finish_time", T.TimestampNTZType(), True),
    T.StructField("wm_vltyp", T.IntegerType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("duration_sec", T.IntegerType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("weekday_name", T.StringType(), True),
    T.StructField("is_weekend", T.BooleanType(), True),
    T.StructField("location_row", T.IntegerType(), True),
    T.StructField("location_id", T.IntegerType(), True),
    T.StructField("wm_vsola", DECIMAL, True),
])

STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)

# Columns of the published fact table, key first.
FACT_COLUMNS = (
    "picking_id", "picker_key", "location_key", "date_key", "duration_sec",
    "volume", "wm_vsola", "start_time", "finish_time", "product_id", "collli_id",
)

# Task measures the fact carries over from staging unchanged.
FACT_MEASURES = (
    "duration_sec", "volume", "wm_vsola", "start_time", "finish_time",
    "product_id", "collli_id",
)

# Published table names, by layer.
STAGING_TABLE = "staging.clean_picking_data"
LOAD_REPORT_TABLE = "staging.load_report"
DELIVERY_REPORT_TABLE = "staging.delivery_report"
DIM_DATE_TABLE = "dw.dim_date"
DIM_PICKER_TABLE = "dw.dim_picker"
DIM_LOCATION_TABLE = "dw.dim_location"
FACT_TABLE = "dw.fact_picking"
HOTSPOT_VIEW = "dw.v_row_hotspots"
