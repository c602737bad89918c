"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_no bigint, line string"
TALENT_SCHEMA = (
    "id string, created_at timestamp_ntz, title string, content string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, province_code string, city_code string, "
    "lat double, lng double, words string"
)

SCHEMAS = {
    "articles": "id string, type_code string, content string",
    "basket_lines": LINES_SCHEMA,
    "bus_positions": (
        "bus_id string, createat string, sort_no int, status int, updateat string, "
        "version_no int, code string, lat double, lon double"
    ),
    "bus_sites": LINES_SCHEMA,
    "cities": "city_code string, city_name string",
    "city_locations": "province string, city string, lat double, lng double",
    "keyed_cells": (
        "write_no bigint, store_name string, row_key string, col_family string, "
        "qualifier string, cell_ms bigint, kind string, cell_value string"
    ),
    "labelled_lines": LINES_SCHEMA,
    "movie_ratings": "user_id string, movie_id string, score string",
    "provinces": "province_code string, province_name string",
    "talent_demand": TALENT_SCHEMA,
    "talent_supply": TALENT_SCHEMA,
    "word_list": "entry_no bigint, word string, word_class string",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_delimited(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table from unquoted CSV, the format written by the text export."""
    return spark.read.schema(SCHEMAS[table_name]).csv(path, quote="", nullValue="null")
