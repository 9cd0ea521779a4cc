"""Run the command line with ``python -m closebell`` or ``spark-submit``."""

from closebell.cli import main

if __name__ == "__main__":
    main()
