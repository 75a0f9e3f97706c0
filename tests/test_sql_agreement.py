"""Each query with reference SQL returns the same multiset of rows as DuckDB."""

from pathlib import Path

import pytest

from compare import duck, duck_rows, same_multiset, spark_rows
from reviewflow.plans import jobs, reports

SQL_DIR = Path(__file__).resolve().parent.parent / "reviewflow" / "plans" / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
RUNNERS = {"retrieve_overall": jobs.retrieve_review_fields}


def _runner(name):
    return RUNNERS.get(name) or getattr(reports, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = data_dir / scale
    if not root.exists():
        root = data_dir.parent / scale
    if not root.exists():
        pytest.skip(f"no {scale} tables")
    df = _runner(name)(spark, str(root))
    cols, rows = duck(str(root), (SQL_DIR / f"{name}.sql").read_text())
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    ok, why = same_multiset(spark_rows(df), duck_rows(rows))
    assert ok, why
