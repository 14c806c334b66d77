"""Run warehouse jobs on a directory of input tables, writing output to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_atlas import schemas, scratch
from provider_atlas.cleaning.registry import Registry
from provider_atlas.functions.audit import audit_timestamps
from provider_atlas.operators.ordering import with_row_position
from provider_atlas.plans import loads
from provider_atlas.storage.csv_export import publish_csv
from provider_atlas.storage.table import count_rows
from provider_atlas.storage.warehouse import DECLARED_TABLES, Warehouse
