"""IPv4 address to integer conversion for the DataFrame API and SQL."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, shiftright

from quayside.frames import quoted
from quayside.functions.text import anchor_pattern

BLOCK_BITS = 16

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = anchor_pattern(r"\.".join([_OCTET] * 4))
_IP_TO_INT_SQL = """
    CASE WHEN {address} RLIKE r'{pattern}' THEN
          shiftleft(bigint(substring_index({address}, '.', 1)), 24)
        + shiftleft(bigint(substring_index(substring_index({address}, '.', 2), '.', -1)), 16)
        + shiftleft(bigint(substring_index(substring_index({address}, '.', -2), '.', 1)), 8)
        + bigint(substring_index({address}, '.', -1))
    END
"""


def ip_to_int(column_name: str) -> Column:
    """Convert a column of dotted-decimal IPv4 addresses to integers. Invalid values become null."""
    return expr(
        _IP_TO_INT_SQL.format(address=quoted(column_name), pattern=_IPV4_PATTERN)
    )


def ip_join_key(ip_int: Column) -> Column:
    """Return the /16 prefix of an integer IP, which geolocation vendors use to index ranges."""
    return shiftright(ip_int, BLOCK_BITS)


def register_address_functions(spark: SparkSession) -> None:
    """Register ``ip_to_int(text)`` and ``ip_join_key(text)`` as SQL functions in this session."""
    to_int_sql = _IP_TO_INT_SQL.format(address="address", pattern=_IPV4_PATTERN)
    bodies = {
        "ip_to_int": to_int_sql,
        "ip_join_key": f"shiftright({to_int_sql}, {BLOCK_BITS})",
    }
    for name, body in bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(address STRING) "
            f"RETURNS BIGINT RETURN {body}"
        )
