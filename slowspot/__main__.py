"""Entry point for ``python -m slowspot``."""

from slowspot.cli import main

if __name__ == "__main__":
    main()
