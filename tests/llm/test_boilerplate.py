from pyspark.sql.functions import col

from clickledger.llm.boilerplate import (
    extract_host,
    remove_boilerplate,
    strip_boilerplate,
)
from tests.llm.corpora import documents, sort_rows, generate_edge_case_rows


def test_detects_boilerplate_by_document_frequency_per_host(spark):
    rows = [(n, f"menu\nstory {n}\n\n  menu\r", "shop") for n in range(3)]
    rows += [(3, "story 3\nhalf", "shop"), (4, "half\nhalf", "shop")]
    rows += [
        (10 + n, f"menu\npost {n}" if n < 4 else f"post {n}", "blog") for n in range(10)
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), ratio=0.4, min_pages=2)
    expected = [(n, f"story {n}\n", 4, 2) for n in range(3)]
    expected += [(n, text, text.count("\n") + 1, 0) for n, text, _ in rows[3:]]
    assert sort_rows(cleaned_df.collect()) == sort_rows(expected)


def test_edge_case_rows_and_null_host_pages_are_unchanged(spark, rng):
    rows = generate_edge_case_rows(rng) + [(n, "same line", None) for n in range(5)]
    expected = [
        (n, text, 0 if text is None else text.count("\n") + 1, 0) for n, text, _ in rows
    ]
    assert sort_rows(remove_boilerplate(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_strip_preserves_columns_and_drops_boilerplate_only_pages(spark):
    long_page = "\n".join(f"line {n}" for n in range(50_000))
    rows = [(1, long_page, "site")] * 2 + [
        (2, f"{long_page}\nnews", "site"),
        (3, "", "site"),
    ]
    stripped_df = strip_boilerplate(documents(spark, rows))
    expected_df = documents(spark, [(2, "news", "site"), (3, "", "site")])
    assert stripped_df.columns == expected_df.columns
    assert sort_rows(stripped_df.collect()) == sort_rows(expected_df.collect())


def test_supports_url_hosts_without_python_udfs(spark, capsys):
    urls = [
        "http://A.example/1",
        "https://a.example:8/2",
        "http://a.example",
        "not a url",
    ]
    pages_df = documents(
        spark, [(n, f"footer\n{n}", url) for n, url in enumerate(urls)]
    )
    cleaned_df = remove_boilerplate(pages_df, extract_host(col("source")))
    assert sort_rows(cleaned_df.select("text").collect()) == [
        ("0",),
        ("1",),
        ("2",),
        ("footer\n3",),
    ]
    cleaned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
