"""Command-line interface. Each command takes a lake; its other parameters become CLI arguments."""
