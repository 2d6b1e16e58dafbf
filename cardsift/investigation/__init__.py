"""Evidence gathering for analysts and agents investigating fraud cases."""
