"""Layer plans: storage of the bronze, silver and gold tables and the refresh jobs that rebuild them."""
