"""Order lifecycle, market basket, pricing and customer analytics."""
