"""Run ad hoc SQL against a warehouse without modifying the warehouse or the caller's session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.sources import storage
from shiplag.sources.warehouse import VIEW_NAMES, Warehouse

# Matches quoted text, a line comment, the start of a block comment, or any other single character.
TOKEN_PATTERN = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*|.""",
    re.DOTALL,
)
COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
NAME = r"(?:(?P<name>\w+)|`(?P<quoted>\w+)`)"
CREATE_OR_CACHE_PATTERN = re.compile(
    r"(?:CREATE\s+(?P<replace>OR\s+REPLACE\s+)?TEMP(?:ORARY)?|CACHE(?:\s+LAZY)?)\s+"
    rf"(?:(?P<stored>TABLE)|VIEW)\s+(?P<optional>IF\s+NOT\s+EXISTS\s+)?{NAME}"
    r"\s*(?:\((?P<columns>[\w\s,]+)\))?\s*\bAS\b(?P<query>.*)",
    re.IGNORECASE | re.DOTALL,
)
DROP_OR_UNCACHE_PATTERN = re.compile(
    rf"(?:DROP|UNCACHE)\s+(?:TABLE|VIEW)\s+(?P<optional>IF\s+EXISTS\s+)?{NAME}",
    re.IGNORECASE,
)


class DisallowedStatementError(ValueError):
    """Raised when a statement is neither read-only nor a valid temp view or table operation."""


def run_query(
    spark: SparkSession,
    warehouse: Warehouse,
    sql: str,
    zero_divisor_is_null: bool = False,
) -> DataFrame:
    """Run read-only Spark SQL: a query, or a DESCRIBE, SHOW or EXPLAIN statement."""
    return run_script(spark, warehouse, sql, zero_divisor_is_null)


def run_script(
    spark: SparkSession,
    warehouse: Warehouse,
    script: str,
    zero_divisor_is_null: bool = True,
) -> DataFrame:
    """Run a script's statements in order against ``VIEW_NAMES`` and return the last query's result.

    Besides read-only statements, a script may use ``CREATE TEMP VIEW``, ``CREATE TEMP TABLE``
    (materialized in the scratch directory) and ``DROP`` on either. Any that remain are cleaned up
    when the script ends. The script runs in an isolated session with the caller's configuration.

    Args:
        zero_divisor_is_null: Disable ANSI mode, so that division by zero and invalid casts
            return null instead of raising an error.

    Raises:
        DisallowedStatementError: A statement would write data or change the configuration, or the
            script contains no query.
    """
    session = _create_isolated_session(spark, warehouse)
    if zero_divisor_is_null:
        session.conf.set("spark.sql.ansi.enabled", False)
    statements = list(split_statements(script))
    query_indices = [
        index for index, sql in enumerate(statements) if _is_query(session, sql)
    ]
    if not query_indices:
        raise DisallowedStatementError(
            "The script has no query whose result could be returned."
        )

    registry = _TempViewRegistry(session)
    try:
        for index, statement in enumerate(statements):
            if create_match := CREATE_OR_CACHE_PATTERN.fullmatch(statement):
                registry.name(create_match)
            elif drop_match := DROP_OR_UNCACHE_PATTERN.fullmatch(statement):
                registry.release(drop_match)
            elif index == query_indices[-1] and registry.any_stored():
                result_df = _materialize_result(session.sql(statement))
            else:
                result_df = session.sql(statement)
    finally:
        registry.release_all()
    return result_df


def split_statements(script: str) -> Iterator[str]:
    """Yield a script's non-empty statements, stripping comments but preserving query hints."""
    statement, pos = "", 0
    while pos < len(script):
        token = TOKEN_PATTERN.match(script, pos)[0]
        if token == "/*":
            token = script[pos : _find_comment_end(script, pos)]
        pos += len(token)
        if token != ";":
            is_comment = token.startswith(("--", "/*")) and not token.startswith("/*+")
            statement += " " if is_comment else token
        if token == ";" or pos == len(script):
            if statement.strip():
                yield statement.strip()
            statement = ""


class _TempViewRegistry:
    """Tracks a script's temp views and the scratch directories of those that are materialized."""

    def __init__(self, session: SparkSession) -> None:
        self._session = session
        self._own_folders = storage.ManagedFolders(session)
        self._folders: dict[str, str | None] = {}

    def any_stored(self) -> bool:
        return any(self._folders.values())

    def name(self, match: re.Match) -> None:
        name = _extract_view_name(match)
        scratch_path = None
        if name in self._folders and not match["replace"]:
            if match["optional"]:
                return
            raise DisallowedStatementError(
                f"There already is a temporary result {name}."
            )
        df = self._session.sql(match["query"])
        if match["columns"]:
            df = df.toDF(*re.findall(r"\w+", match["columns"]))
        if match["stored"]:
            scratch_path = storage.new_scratch_path(self._session)
            self._own_folders.create(scratch_path)
            df = storage.write_table(df, scratch_path)
            self._own_folders.discard(self._folders.get(name))
        df.createOrReplaceTempView(name)
        self._folders[name] = scratch_path or self._folders.get(name)

    def release(self, match: re.Match) -> None:
        name = _extract_view_name(match)
        if name not in self._folders and not match["optional"]:
            raise DisallowedStatementError(f"There is no temporary result {name}.")
        self._session.catalog.dropTempView(name)
        self._own_folders.discard(self._folders.pop(name, None))

    def release_all(self) -> None:
        self._own_folders.discard_all()


def _extract_view_name(match: re.Match) -> str:
    name = (match["name"] or match["quoted"]).lower()
    if name in VIEW_NAMES:
        raise DisallowedStatementError(f"{name} is a table of the warehouse.")
    return name


def _find_comment_end(script: str, start: int) -> int:
    depth = 0
    for delimiter in COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise DisallowedStatementError("A comment is never closed.")


def _is_query(session: SparkSession, statement: str) -> bool:
    """Return whether a statement produces rows, raising an error if it is not allowed."""
    if create_match := CREATE_OR_CACHE_PATTERN.fullmatch(statement):
        _require_read_only(session, create_match["query"])
    if ddl_match := create_match or DROP_OR_UNCACHE_PATTERN.fullmatch(statement):
        _extract_view_name(ddl_match)
        return False
    _require_read_only(session, statement)
    return True


def _require_read_only(session: SparkSession, statement: str) -> None:
    """Raise unless the statement is read-only. Spark's parser rejects writes inside a subquery."""
    parser = session._jsparkSession.sessionState().sqlParser()
    if (
        parser.parsePlan(statement)
        .nodeName()
        .startswith(("Describe", "Show", "Explain"))
    ):
        return
    with suppress(ParseException):
        parser.parsePlan(f"SELECT * FROM ({statement})")
        return
    raise DisallowedStatementError(f"This statement does more than read: {statement}")


def _create_isolated_session(spark: SparkSession, warehouse: Warehouse) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        with suppress(AnalysisException):
            session.conf.set(key, value)
    # Use a global temp view to share each DataFrame across sessions.
    global_view = f"shiplag_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    try:
        for view_name, table_name in VIEW_NAMES.items():
            warehouse[table_name].createOrReplaceGlobalTempView(global_view)
            session.table(f"{database}.{global_view}").createOrReplaceTempView(
                view_name
            )
    finally:
        spark.catalog.dropGlobalTempView(global_view)
    return session


def _materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a result so it outlives its temp tables, keeping column names and row order."""
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    void_columns = {
        name: F.lit(None) for name, dtype in renamed_df.dtypes if dtype == "void"
    }
    indexed_df = renamed_df.drop(*void_columns).withColumn(
        "row", F.monotonically_increasing_id()
    )
    result_df = (
        storage.materialize(indexed_df, "answer")
        .orderBy("row")
        .withColumns(void_columns)
    )
    return result_df.select(*renamed_df.columns).toDF(*df.columns)
