"""Landing JSON lines: declared schema, quarantine of malformed lines."""

from reviewflow.plans import jobs

# Made-up landing lines for the test, including deliberately broken ones.
LINES = [
    '{"asin":"A","reviewerID":"U1","reviewerName":"Kim","reviewText":"Good.","overall":5.0,'
    '"attrs":{"size":"S"},"tags":["gift"],"style":{"Size:":" Large","Color:":"Red"}}',
    '{"asin":"B","reviewerID":"U2","reviewText":"Fine","overall":"4.7"}',
    '{broken',
    '',
    '   ',
    '{"asin":"caf\\u00e9","overall":null}',
    '{"asin":"café"}',
    '{"asin": "X", "overall": 5.0, "reviewText": "trunc',
    '[{"asin":"D"}]',
]


def _lines(spark):
    return spark.createDataFrame([("landing/beauty/2026-01-01/batch-1.json", i + 1, l, None)
                                  for i, l in enumerate(LINES)],
                                 "batch_file string, line_no long, line string, arrived_at timestamp")


def test_white_space_trailing_text_and_odd_types(spark, tmp_path):
    # Made-up lines: each pair is the line and what must be read from it, None for the quarantine.
    cases = [
        ('{"asin":"A","overall":5.10}\r', ("A", "5.10", None)),
        ('\t {"asin":"A","overall":1e0}\t', ("A", "1e0", None)),
        ('{"asin":"A","attrs":{"overall":3.0},"overall":4.50}', ("A", "4.50", None)),
        ('{"asin":"A","overall":"4.6","verified":"true"}', ("A", "4.6", True)),
        ('{"asin":"A","unixReviewTime":{"odd":1},"image":7,"style":"red","verified":true}', ("A", None, True)),
        ('{"asin":"A"} {"asin":"B"}', None),
        ('{"asin":"A"},{"asin":"B"}', None),
        ('{"asin":"A"} junk }', None),
        ('{"asin":"A"}] junk }', None),
        ("{'asin':'A'}", None),
        ("null", None),
        (None, None),
    ]
    lines = spark.createDataFrame([("f", i, line, None) for i, (line, _) in enumerate(cases)],
                                  "batch_file string, line_no long, line string, arrived_at timestamp")
    good = jobs.scan_lines(lines, str(tmp_path / "quarantine"))
    got = {r["line_no"]: (r["asin"], r["overall"], r["verified"]) for r in good.collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases) if want}
    kept = {(r["batch_file"], r["line_no"]) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert kept == {("f", i) for i, (_, want) in enumerate(cases) if not want}
