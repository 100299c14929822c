"""functions of georoute."""
