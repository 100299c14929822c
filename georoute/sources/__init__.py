"""sources of georoute."""
