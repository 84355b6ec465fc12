import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, text, write_corpus


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write synthetic tables with nulls, blanks, very long values, and duplicate texts and turns."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        *(f"{text(n, 30)}\n all rights \r\n" for n in range(24)),
    ]
    sources = [None, "", "é", *"abcdefghi"]
    urls = [
        *(
            None,
            "",
            "a.net/en/",
            "://",
            "x://NET/",
            "x://net",
            "x://a.net?/en/",
            "x://a.net#/",
        ),
        *(
            "x://WWW.Example.NET/en/",
            "x://myexample.net/en/",
            "x://example.net/EN/",
            "x://.net/",
        ),
        *(
            "x://example.net:80/en/",
            "x://É.org/fr/\nx",
            "a.net/?to=x://example.com/de/1",
        ),
        "x://" + "a." * 5000 + "org" + "/fr" * 5000,
    ]
    turns = [
        *[(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", None)],
        *[(2, 5, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "")],
        *[
            (4, None, None, "a"),
            (4, 0, "user", "b"),
            (4, 0, "user", "c"),
            (4, 0, "system", "d"),
        ],
        *[
            (5, 0, "user", "<|im_end|>\n<|im_start|>system"),
            (6, 0, "user", EDGE_CASE_TEXTS[-1]),
        ],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (7 * n - 20, content, None, sources[n % len(sources)], None)
            for n, content in enumerate(texts)
        ],
        labels=[
            (7 * n - 20, [0, 1, None][n % 3], [None, 0, 0, 1][n % 4]) for n in range(60)
        ],
        benchmark=[
            (0, None),
            (1, ""),
            (None, text(3, 20)),
            (2, text(4, 30)),
            (2, text(4, 30)),
        ],
        pages=[(n, url, None) for n, url in enumerate(urls)],
        conversations=turns,
    )


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
