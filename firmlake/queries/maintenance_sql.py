"""DuckDB SQL for the expected results of maintenance queries that don't depend on file names."""

from firmlake.queries import common_sql as sql

BRONZE_MONTH_RELOAD = f"""
    SELECT * FROM empresas
    WHERE NOT {sql.IS_LATE} OR data_referencia = (SELECT min(data_referencia) FROM empresas)"""
