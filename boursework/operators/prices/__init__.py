"""Transform provider responses into price rows, bars, daily series and market-wide statistics."""
