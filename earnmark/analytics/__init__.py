"""Pay statements, plan costing and sales analytics."""
