"""Where data comes from and where reports go."""
