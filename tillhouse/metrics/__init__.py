"""Revenue, returns and inventory measures over the dimensional model.

Revenue includes canceled orders, and refunds include pending and rejected returns.
"""
