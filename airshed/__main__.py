"""Entry point for `python -m airshed`."""

from airshed.cli import main

if __name__ == "__main__":
    main()
