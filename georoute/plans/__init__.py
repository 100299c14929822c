"""plans of georoute."""
