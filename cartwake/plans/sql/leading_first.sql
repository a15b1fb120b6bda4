click_count DESC, order_count DESC, pay_count DESC, category_id
