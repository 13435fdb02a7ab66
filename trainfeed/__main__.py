"""Command-line entry point."""

from trainfeed.cli import main

if __name__ == "__main__":
    main()
