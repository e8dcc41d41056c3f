"""Independent DuckDB SQL reference implementations of the queries that return exact results.

Each query function's SQL is stored next to its module as `<function name>.sql`. It reads the data directory's
tables by name, favors readability over performance, and may use the shared relations below.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]


def _render_template(path: str, source: str = "") -> str:
    return (_PACKAGE_DIR / path).read_text(encoding="utf-8").replace("{source}", source)
