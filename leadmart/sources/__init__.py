"""Data I/O: declared sources, warehouse tables and exports."""
