"""Table-level operators: silver cleaning, gold marts, KPIs and questions."""
