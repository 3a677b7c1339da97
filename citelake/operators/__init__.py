"""Table-level operators: silver cleaning, gold marts, rankings, trends and data-quality reports."""
