"""The two worked warehouses: flight tickets and retail purchases and sales."""
