"""Recipe and shift costing, at fixed prices and across the change history."""
