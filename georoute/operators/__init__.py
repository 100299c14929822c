"""operators of georoute."""
