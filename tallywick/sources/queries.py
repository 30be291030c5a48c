"""Execution of ad hoc, parameterized Spark SQL queries."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingParameterError(ValueError):
    """Raised when a query references an unbound parameter."""


def run_query(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, object],
    **tables: DataFrame,
) -> DataFrame:
    """Run a Spark SQL query over the named ``tables``, binding ``:name`` parameter markers.

    Parameters are bound as values rather than interpolated into the query text, which prevents
    SQL injection. The table names are scoped to this query, not to the session.
    """
    views = {name: f"{name}_{uuid4().hex}" for name in tables}
    ctes = ", ".join(f"{name} AS (TABLE {view})" for name, view in views.items())
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        return spark.sql(
            f"WITH {ctes} ({query.rstrip().removesuffix(';')}\n)", dict(parameters)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        name = error.getMessageParameters()["name"]
        raise MissingParameterError(f"The query needs a value for :{name}.") from error
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
