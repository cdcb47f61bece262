"""Named queries over the codes, names and resources in an archive."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.dimensions import history, identity, names, star
from quarterbook.session import create_scratch_folder, scratch_scope
from quarterbook.sinks.tables import replace_table
from quarterbook.sources.archive import load


def standardize_agency_names(spark: SparkSession, archive: str) -> DataFrame:
    """Write the ledger with standardized agency names and return each row's old and new name."""
    path = create_scratch_folder(spark, "standardized")
    with scratch_scope():
        standardized = replace_table(
            names.with_standard_name(load(spark, archive)), path
        )
    return standardized.select(
        "source_file", "line_no", "agencynbr", "agencyname", "standard_name", "changed"
    )


def similar_descriptions(spark: SparkSession, archive: str) -> DataFrame:
    """Find near-duplicate names and descriptions as candidates for standardization."""
    return names.find_similar_spellings(load(spark, archive))


def build_star_schema(spark: SparkSession, archive: str) -> DataFrame:
    """Write five dimension tables and a fact table, and return fact totals per dimension member."""
    return star.build_star(load(spark, archive), create_scratch_folder(spark, "star"))


def description_history(spark: SparkSession, archive: str) -> DataFrame:
    """Write each code's description history with the months in which each version was valid."""
    versions = history.build_description_history(load(spark, archive))
    return replace_table(versions, create_scratch_folder(spark, "history"))


def code_identity_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster agency and department codes linked by chains of renames and renumberings."""
    return identity.find_code_clusters(load(spark, archive))


def resource_lineage(spark: SparkSession, archive: str) -> DataFrame:
    """Trace files republished under new ids, names or URLs to their current id."""
    return identity.build_resource_lineage(load(spark, archive, "catalog_history"))
