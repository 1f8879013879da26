"""Research: statistics and models over the warehouse's bars and broker positions."""
