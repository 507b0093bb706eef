"""Reading the raw inputs and writing the promise fact table."""
