"""CLI entry point: ``python -m lakelayers default|monitoring|live --root URI --schema NAME``."""

from lakelayers.cli import main

if __name__ == "__main__":
    main()
