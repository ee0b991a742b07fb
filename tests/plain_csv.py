"""Parse malformed CSV text sequentially with Python's strict CSV parser."""

import csv
from collections.abc import Iterator


def parse_csv_sequentially(text: str) -> Iterator[tuple[int, int, str, list[str]]]:
    """Yield (start line, line count, status, fields) for each record in newline-terminated text."""
    lines = [f"{line}\n" for line in text.split("\n")[:-1]]
    start = 0
    while start < len(lines):
        reader = csv.reader(
            (lines[index] for index in range(start, len(lines))), strict=True
        )
        try:
            fields, line_count, status = next(reader), reader.line_num, "staged"
        except csv.Error:
            fields, line_count, status = [], 1, "quarantined"
        if lines[start] == "\n":
            status = "empty"
        elif fields[:30:29] == ["Type", "Order Id"]:
            fields, status = [], "header"
        yield start + 1, line_count, status, fields
        start += line_count
