"""Entry point for `python -m loopwise` and `spark-submit`."""

from loopwise.cli import main

if __name__ == "__main__":
    main()
