"""Entry point for ``python -m flagfall`` and ``spark-submit flagfall/__main__.py``."""

from flagfall.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
