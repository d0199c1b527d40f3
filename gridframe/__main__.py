"""Entry point for `python -m gridframe` and `spark-submit`."""

from gridframe.cli import main

if __name__ == "__main__":
    main()
