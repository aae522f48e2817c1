"""Readers for the landed input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadloom import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name, binding its columns to the declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts")


def raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_comments")


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def dump_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_manifest")


def user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_requests")


def community_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "community_requests")
