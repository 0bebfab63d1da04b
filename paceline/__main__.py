"""Command-line entry point."""

from paceline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
