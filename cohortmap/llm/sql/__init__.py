"""Brute-force reference queries in plain DuckDB SQL. The tests compare each job's output with its reference query."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
