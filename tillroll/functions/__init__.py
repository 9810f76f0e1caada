"""Column expressions for parsing raw strings and exact money arithmetic. All run in the JVM."""

from tillroll.functions.dates import parse_timestamp
from tillroll.functions.numbers import parse_coordinate, parse_money

# Parsers for the transaction columns that are ingested as strings.
TRANSACTION_PARSERS = {
    "timestamp": parse_timestamp,
    "amount": parse_money,
    "lat": parse_coordinate,
    "longitude": parse_coordinate,
}
