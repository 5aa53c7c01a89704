"""Entry point for `python -m leadmart` and for spark-submit."""

from leadmart.cli import main

if __name__ == "__main__":
    main()
