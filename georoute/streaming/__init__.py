"""streaming of georoute."""
