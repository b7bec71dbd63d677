from pathlib import Path

from starmart.catalog import QUERIES
from starmart.cli import main


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_cli_lists_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
