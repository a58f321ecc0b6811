"""The reports as slow, plain Python over lists of rows, written from what they mean and not from how they are computed.

Each public function takes a :class:`Shop` and yields the rows of the job of the same name. Money is held as fractions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise, product
from statistics import linear_regression, mean
from types import SimpleNamespace

VIEW = "product_view"
ADD = "add_to_cart"
FAILURE = "add_to_cart_failure"
PURCHASE = "purchase"
REVIEW = "submit_review"
RETURN = "return_item"
TYPES = (VIEW, ADD, FAILURE, PURCHASE, REVIEW, RETURN)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


class Rows(list):
    """Rows with attributes, and the few things that reports ask of them."""

    def where(self, holds=lambda row: True, **values) -> Rows:
        return Rows(
            row
            for row in self
            if holds(row) and all(getattr(row, k) == v for k, v in values.items())
        )

    def of(self, *types: str) -> Rows:
        return self.where(lambda row: row.event_type in types)

    def having(self, *names: str) -> Rows:
        return self.where(
            lambda row: all(getattr(row, name) is not None for name in names)
        )

    def by(self, *names: str) -> list[tuple]:
        groups = defaultdict(Rows)
        for row in self:
            groups[tuple(getattr(row, name) for name in names)].append(row)
        return [(*key, rows) for key, rows in groups.items()]

    def all(self, name: str) -> list:
        return [getattr(row, name) for row in self.having(name)]

    def sum(self, name: str):
        return sum(self.all(name))

    def distinct(self, *names: str) -> int:
        return len(self.having(*names).by(*names))


class Shop:
    """The tables of a shop. Events are in order of time and id, and carry their day, category, amount and delay."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.products, self.periods, self.prices, self.events = (
            Rows(SimpleNamespace(**row) for row in tables[name])
            for name in ("products", "discount_periods", "list_prices", "live_events")
        )
        categories = {
            key: min(rows.all("category"), default=None)
            for key, rows in self.products.by("product_id")
        }
        self.events.sort(key=lambda e: (e.event_timestamp, e.event_id))
        for e in self.events:
            e.time, e.day = e.event_timestamp, e.event_timestamp.date()
            e.hour = e.time.replace(minute=0, second=0, microsecond=0)
            e.week, e.month = e.day - e.day.weekday() * DAY, e.day.replace(day=1)
            e.category, e.is_listed = (
                categories.get(e.product_id),
                e.product_id in categories,
            )
            e.amount = (
                None
                if None in (e.sale_price, e.quantity)
                else Fraction(str(e.sale_price)) * e.quantity
            )
            e.refund = e.amount and e.amount / e.quantity * abs(e.quantity)
            e.delay = (e.received_at - e.time).total_seconds()
        self.purchases = self.events.of(PURCHASE)


def _ratio(numerator, denominator):
    return numerator / denominator if denominator and numerator is not None else None


def _conversion_rate(rows: Rows):
    bought = rows.of(PURCHASE)
    return (
        _ratio(bought.distinct("product_id", "session_id"), len(rows.of(VIEW)))
        if bought
        else None
    )


def _discounted_share(bought: Rows):
    return _ratio(bought.where(on_sale=True).sum("quantity"), bought.sum("quantity"))


def funnel_by_category(shop: Shop):
    for category, rows in (
        shop.events.of(VIEW, ADD, PURCHASE)
        .having("session_id", "product_id")
        .by("category")
    ):
        seen, carted, bought = (
            rows.of(step).distinct("session_id", "product_id")
            for step in (VIEW, ADD, PURCHASE)
        )
        yield category, seen, carted, bought, _ratio(carted, seen), _ratio(
            bought, carted
        ), _ratio(bought, seen)


def ordered_funnel_by_source(shop: Shop):
    counts = defaultdict(Counter)
    for _, rows in shop.events.having("session_id").by("session_id"):
        reached = rows.of(VIEW).having("product_id")
        for step in (VIEW, ADD, PURCHASE):
            reached = [
                e
                for e in rows.of(step)
                for r in reached
                if r.product_id == e.product_id and r.time <= e.time
            ]
            reached = list({e.event_id: e for e in reached}.values())
            counts[rows[0].source][step] += bool(reached)
    for source, count in counts.items():
        if count[VIEW]:
            yield source, *count.values(), count[ADD] / count[VIEW], _ratio(
                count[PURCHASE], count[ADD]
            )


def abandoned_sessions(shop: Shop):
    for session, rows in shop.events.having("session_id").by("session_id"):
        if (adds := rows.of(ADD)) and not rows.of(PURCHASE):
            sums = adds.distinct("product_id"), adds.sum("quantity"), adds.sum("amount")
            yield session, min(adds.all("user_id"), default=None), len(
                adds
            ), *sums, adds[-1].time


def repeat_after_abandon(shop: Shop):
    keys = "user_id", "session_id", "product_id"
    for user, session, item, (add, *_) in shop.events.of(ADD).having(*keys).by(*keys):
        bought = shop.purchases.having("session_id").where(product_id=item)
        later = [e for e in bought.where(user_id=user) if e.time > add.time]
        for e in [] if bought.where(session_id=session) else later[:1]:
            yield user, session, item, add.time, e.session_id, e.time, e.sale_price, (
                e.time - add.time
            ) / HOUR


def out_of_stock_failures(shop: Shop):
    for item, rows in (
        shop.events.of(ADD, FAILURE).having("product_id").by("product_id")
    ):
        failed = rows.of(FAILURE)
        in_stock = max(
            shop.products.where(product_id=item).all("in_stock"), default=None
        )
        last = max(failed.all("time"), default=None)
        yield item, len(rows), len(failed), len(failed) / len(rows), failed.distinct(
            "session_id"
        ), last, in_stock


def stockout_substitutes(shop: Shop):
    outcomes = Rows()
    for _, rows in shop.events.having("session_id", "product_id").by("session_id"):
        for item, (failure, *_) in rows.of(FAILURE).by("product_id"):
            other = next(
                (
                    e.product_id
                    for e in rows.of(ADD)
                    if e.time > failure.time and e.product_id != item
                ),
                None,
            )
            outcomes.append(
                SimpleNamespace(
                    item=item,
                    other=other,
                    sold=other in rows.of(PURCHASE).all("product_id"),
                )
            )
    for item, other, rows in outcomes.by("item", "other"):
        yield item, other, len(rows), rows.sum("sold"), len(rows) / len(
            outcomes.where(item=item)
        )


def returns_by_category(shop: Shop):
    for category, rows in shop.events.of(PURCHASE, RETURN).by("category"):
        units = rows.of(PURCHASE).sum("quantity")
        back = rows.of(RETURN)
        rate = _ratio(len(back), max(units, 0))
        yield category, units, len(back), sum(map(abs, back.all("quantity"))), back.sum(
            "refund"
        ), rate


def return_lag(shop: Shop):
    for event_id, (back, *_) in shop.events.of(RETURN).by("event_id"):
        own = shop.purchases.having("user_id", "product_id").where(
            user_id=back.user_id, product_id=back.product_id
        )
        last = max(
            (e for e in own if e.time <= back.time), key=lambda e: e.time, default=None
        )
        match = (
            (last.event_id, last.time, (back.time - last.time).total_seconds())
            if last
            else (None,) * 3
        )
        yield event_id, back.user_id, back.product_id, back.time, *match


def review_gap(shop: Shop):
    for p in shop.products:
        ratings = [
            r
            for r in shop.events.of(REVIEW).where(product_id=p.product_id).all("rating")
            if 1 <= r <= 5
        ]
        if ratings:
            gap = p.avg_rating and mean(ratings) - p.avg_rating
            yield p.product_id, len(ratings), sum(r <= 2 for r in ratings), mean(
                ratings
            ), p.avg_rating, gap


def seasonality_profile(shop: Shop):
    for cell in product(range(7), range(24)):
        rows = Rows(e for e in shop.events if (e.time.weekday(), e.time.hour) == cell)
        bought = rows.of(PURCHASE)
        share = len(rows) / len(shop.events)
        yield *cell, len(rows), rows.distinct("session_id"), len(bought), bought.sum(
            "amount"
        ), share


def source_mix(shop: Shop):
    for source, rows in shop.events.by("source"):
        sessions = rows.distinct("session_id")
        buying = rows.of(PURCHASE).distinct("session_id")
        revenue = rows.of(PURCHASE).sum("amount")
        share = _ratio(revenue, shop.purchases.sum("amount"))
        yield source, rows.distinct("user_id"), sessions, buying, _ratio(
            buying, sessions
        ), revenue, share


def price_drops(shop: Shop):
    for item, rows in shop.purchases.having("product_id", "sale_price").by(
        "product_id"
    ):
        for (day_before, before), (day, now) in pairwise(rows.by("day")):
            if (low := min(now.all("sale_price"))) < (
                high := min(before.all("sale_price"))
            ):
                on_sale = bool(now.where(sale_price=low, on_sale=True))
                yield item, day, low, day_before, high, _ratio(
                    high - low, high
                ), on_sale


def discount_effectiveness(shop: Shop):
    for category, rows in [*shop.purchases.by("category"), (None, shop.purchases)]:
        units, revenue = (
            (rows.sum(name), rows.where(on_sale=True).sum(name))
            for name in ("quantity", "amount")
        )
        yield rows is shop.purchases, category, *units, _discounted_share(
            rows
        ), *revenue


def discount_conversion_lift(shop: Shop):
    for category, rows in shop.events.having("session_id", "product_id").by("category"):
        if offers := [
            pair for _, _, pair in rows.by("session_id", "product_id") if pair.of(VIEW)
        ]:
            kinds = [
                [o for o in offers if any(o.of(VIEW).all("on_sale")) == flag]
                for flag in (True, False)
            ]
            steps = product((ADD, PURCHASE), kinds)
            rates = [
                _ratio(sum(bool(offer.of(step)) for offer in kind), len(kind))
                for step, kind in steps
            ]
            yield category, *map(len, kinds), *rates, _ratio(*rates[2:])


def discount_depth(shop: Shop):
    sales = Rows()
    for e in shop.purchases.having("amount"):
        prices = shop.prices.where(product_id=e.product_id)
        valid = [p for p in prices if p.valid_from <= e.day <= (p.valid_to or e.day)]
        price = (
            max(valid, key=lambda p: (p.valid_from, p.price_id)).list_price
            if valid
            else None
        )
        listed = Fraction(str(price or 0))
        band = None
        markdown = None
        if listed > 0:
            reduction = listed - Fraction(str(e.sale_price))
            band = 10 * math.floor(10 * max(reduction, 0) / listed)
            markdown = reduction * e.quantity
        sales.append(SimpleNamespace(**vars(e), band=band, markdown=markdown))
    for category, band, rows in sales.by("category", "band"):
        markdown = None if band is None else rows.sum("markdown")
        yield category, band, len(rows), rows.sum("quantity"), rows.sum(
            "amount"
        ), markdown


def kpis_by_category(shop: Shop):
    for category, week, rows in (
        shop.events.of(VIEW, PURCHASE).where(is_listed=True).by("category", "week")
    ):
        bought = rows.of(PURCHASE)
        counts = (
            len(rows.of(VIEW)),
            bought.distinct("product_id"),
            bought.distinct("product_id", "session_id"),
        )
        price = _ratio(bought.sum("sale_price"), len(bought.all("sale_price")))
        yield category, week, *counts, bought.sum("quantity"), bought.sum(
            "amount"
        ), price, _conversion_rate(rows)


def _filter_by_category_and_dates(
    events: Rows, category: str | None, first: date, last: date
) -> Rows:
    return events.where(
        lambda e: first <= e.day <= last and category in (None, e.category)
    )


def kpis_by_discount_period(shop: Shop):
    events = shop.events.of(VIEW, PURCHASE).where(is_listed=True)
    for p in shop.periods:
        for item, rows in _filter_by_category_and_dates(
            events, p.category, p.start_date, p.end_date
        ).by("product_id"):
            bought = rows.of(PURCHASE)
            sums = (
                bought.distinct("session_id"),
                bought.sum("quantity"),
                bought.sum("amount"),
            )
            yield p.period_id, item, len(rows.of(VIEW)), *sums, _conversion_rate(
                rows
            ), _discounted_share(bought)


def discount_period_uplift(shop: Shop):
    for p in shop.periods.where(lambda p: p.start_date <= p.end_date):
        during = _filter_by_category_and_dates(
            shop.purchases, p.category, p.start_date, p.end_date
        )
        figures = []
        before = _filter_by_category_and_dates(
            shop.purchases, p.category, p.start_date - 14 * DAY, p.start_date - DAY
        )
        for name in ("quantity", "amount"):
            daily = during.sum(name) / ((p.end_date - p.start_date).days + 1)
            baseline = before.sum(name) / 14
            figures += daily, baseline, _ratio(daily, max(baseline, 0))
        yield p.period_id, *figures


def product_tiers(shop: Shop):
    # Each tier's range of reviews and of ratings.
    tiers = {
        "bestseller": (1000, 7500, 4.3, 4.9),
        "bad_product": (800, 4000, 2.5, 3.5),
        "average": (50, 800, 3.6, 4.6),
        "new_or_niche": (0, 50, 3.0, 4.9),
    }
    rows = []
    for p in shop.products:
        known = {} if None in (p.review_count, p.avg_rating) else tiers
        fitting = (
            name
            for name, (a, b, c, d) in known.items()
            if a <= p.review_count <= b and c <= p.avg_rating <= d
        )
        units = shop.purchases.where(product_id=p.product_id).sum("quantity")
        rows.append((p.product_id, p.category, next(fitting, "unclassified"), units))
    return [
        (*row, mean(other[3] for other in rows if other[2] == row[2])) for row in rows
    ]


def session_summary(shop: Shop):
    for session, rows in shop.events.having("session_id").by("session_id"):
        firsts = [
            next(iter(rows.all(name)), None) for name in ("user_id", "source", "time")
        ]
        counts = [len(rows), *(len(rows.of(kind)) for kind in TYPES)]
        yield session, *firsts, rows[-1].time, *counts, rows.of(PURCHASE).sum("amount")


def quality_report(shop: Shop):
    events, products = shop.events, shop.products
    checks = {
        "unknown_event_type": lambda e: e.event_type not in TYPES,
        "missing_user": lambda e: e.user_id is None,
        "missing_session": lambda e: e.session_id is None,
        "missing_product": lambda e: e.product_id is None,
        "orphan_product": lambda e: e.product_id is not None and not e.is_listed,
        "missing_price": lambda e: e.sale_price is None
        and e.event_type in (ADD, PURCHASE, RETURN),
        "bad_quantity": lambda e: (e.quantity or 0)
        * (-1 if e.event_type == RETURN else 1)
        <= 0,
        "bad_rating": lambda e: e.event_type == REVIEW and e.rating not in range(1, 6),
        "future_timestamp": lambda e: e.delay < 0,
    }
    yield from (
        ("live_events", name, len(events.where(fails)), len(events))
        for name, fails in checks.items()
    )
    yield "live_events", "repeated_event", len(events) - events.distinct(
        "event_id"
    ), len(events)
    yield "products", "repeated_product_id", len(products) - products.distinct(
        "product_id"
    ), len(products)
    yield "products", "bad_regular_price", sum(
        (p.regular_price or 0) <= 0 for p in products
    ), len(products)


def catalog_id_conflicts(shop: Shop):
    for item, rows in shop.products.by("product_id"):
        if len(rows) > 1:
            counts = (
                len(rows),
                len({tuple(vars(row).values()) for row in rows}),
                rows.distinct("category"),
            )
            prices = (
                extreme(rows.all("regular_price"), default=None)
                for extreme in (min, max)
            )
            revenue = shop.purchases.where(product_id=item).sum("amount")
            yield item, *counts, *prices, revenue, revenue * (len(rows) - 1)


def arrival_lateness(shop: Shop):
    for day, rows in shop.events.by("day"):
        delays = sorted(rows.all("delay"))
        counts = (
            sum(d < 0 for d in delays),
            sum(d > 3600 for d in delays),
            sum(d > 86400 for d in delays),
        )
        yield day, len(rows), *counts, *(
            delays[-(-len(rows) * percent // 100) - 1] for percent in (50, 99, 100)
        )


def feed_outages(shop: Shop):
    def late(rows: Rows) -> Rows:
        return rows.where(lambda e: e.delay > 3600)

    for kind, events in shop.events.by("event_type"):
        for is_held_back, hours in groupby(
            events.by("hour"), lambda hour: 2 * len(late(hour[1])) > len(hour[1])
        ):
            if is_held_back:
                rows = Rows(e for _, of_hour in hours for e in of_hour)
                count = len(late(rows))
                revenue = late(rows).of(PURCHASE).sum("amount")
                yield kind, rows[0].hour, rows[-1].hour, count, revenue, max(
                    rows.all("received_at")
                ), count < 5


def net_revenue_daily(shop: Shop):
    so_far = 0
    for day, rows in shop.events.of(PURCHASE, RETURN).by("day"):
        gross = rows.of(PURCHASE).sum("amount")
        refunds = rows.of(RETURN).sum("refund")
        so_far += gross - refunds
        yield day, gross, refunds, gross - refunds, so_far


def revenue_cube(shop: Shop):
    bits = {"month": 8, "category": 4, "source": 2, "on_sale": 1}
    for rolled_up in range(16):
        kept = [name for name, bit in bits.items() if not rolled_up & bit]
        for *values, rows in shop.purchases.by(*kept):
            cell = map(dict(zip(kept, values, strict=True)).get, bits)
            counts = rows.distinct("session_id"), rows.distinct("user_id")
            yield rolled_up, *cell, rows.sum("amount"), rows.sum("quantity"), *counts


def revenue_concentration(shop: Shop):
    sellers = [
        (item, rows.sum("amount"))
        for item, rows in shop.purchases.having("product_id").by("product_id")
    ]
    sellers = sorted(
        (seller for seller in sellers if seller[1] > 0),
        key=lambda seller: (-seller[1], seller[0]),
    )
    total = sum(revenue for _, revenue in sellers)
    before = 0
    for position, (item, revenue) in enumerate(sellers, start=1):
        grade = (
            "A"
            if 100 * before < 80 * total
            else "B" if 100 * before < 95 * total else "C"
        )
        before += revenue
        yield item, position, revenue, before / total, grade


def source_attribution(shop: Shop):
    visits = [
        rows[0]
        for *_, rows in shop.events.having("user_id", "session_id").by(
            "user_id", "session_id"
        )
    ]
    credit = defaultdict(lambda: [0, 0, 0])
    for e in shop.purchases.having("user_id", "amount"):
        touches = [
            v
            for v in visits
            if v.user_id == e.user_id and e.time - 168 * HOUR <= v.time <= e.time
        ]
        for place, touch in enumerate(
            sorted(touches, key=lambda v: (v.time, v.session_id)), start=1
        ):
            for model, share in enumerate(
                [place == 1, place == len(touches), Fraction(1, len(touches))]
            ):
                credit[touch.source][model] += e.amount * share
    return [(source, *amounts) for source, amounts in credit.items()]


def repeat_customers(shop: Shop):
    buyers = shop.purchases.having("user_id", "session_id").by("user_id")
    times = {
        user: [order[0].time for _, order in rows.by("session_id")]
        for user, rows in buyers
    }
    for user, rows in buyers:
        orders = len(times[user])
        first = times[user][0]
        last = times[user][-1]
        idle_days = (max(map(max, times.values())).date() - last.date()).days
        pace = _ratio((last - first) / DAY, orders - 1)
        yield user, orders, orders > 1, rows.sum("amount"), first, last, pace, idle_days


def repeat_customer_cohorts(shop: Shop):
    cohorts = defaultdict(Rows)
    for _, rows in shop.purchases.having("user_id").by("user_id"):
        cohorts[rows[0].week] += rows
    for cohort, members in cohorts.items():
        for week, rows in members.by("week"):
            size = members.distinct("user_id")
            buyers = rows.distinct("user_id")
            yield cohort, (
                week - cohort
            ).days // 7, size, buyers, buyers / size, rows.sum("amount")


def bought_together(shop: Shop):
    orders = shop.purchases.having("session_id", "product_id").by("session_id")
    baskets = [sorted(set(rows.all("product_id"))) for _, rows in orders]
    alone = Counter(item for basket in baskets for item in basket)
    for (a, b), both in Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    ).items():
        if both > 1:
            yield a, b, both, both / alone[a], both / alone[b], both * len(
                baskets
            ) / alone[a] / alone[b]


def _compute_health_scores(
    events: Rows, products: Rows, weights: tuple[int, int, int] = (50, 30, 20)
) -> dict[int, tuple]:
    """The return rate and the score of each sold catalogue row, by its index."""
    measures = {}
    for index, p in enumerate(products):
        own = events.where(product_id=p.product_id)
        if (units := own.of(PURCHASE).sum("quantity")) > 0:
            measures[index] = (
                own.of(PURCHASE).sum("amount"),
                p.avg_rating or -1,
                Fraction(len(own.of(RETURN)), units),
            )
    scores, others = {}, max(len(measures) - 1, 1)
    for index, own in measures.items():
        sales, rating, returns = (
            Fraction(sum(m[k] < own[k] for m in measures.values()), others)
            for k in range(3)
        )
        exact = weights[0] * sales + weights[1] * rating + weights[2] * (1 - returns)
        scores[index] = own[2], math.floor(exact * 100 + Fraction(1, 2)) / 100
    return scores


def health_score_history(shop: Shop):
    so_far = Rows()
    for month, rows in shop.events.by("month"):
        so_far += rows
        for index, (_, score) in _compute_health_scores(so_far, shop.products).items():
            yield month, shop.products[index].product_id, score


def health_score_scenarios(shop: Shop):
    standard_places = {}
    for name, weights in {
        "standard": (50, 30, 20),
        "growth": (70, 20, 10),
        "quality": (20, 40, 40),
    }.items():
        scores = _compute_health_scores(shop.events, shop.products, weights)
        for index, (_, score) in scores.items():
            place = 1 + sum(other > score for _, other in scores.values())
            yield name, shop.products[
                index
            ].product_id, score, place, standard_places.setdefault(index, place) - place


def dashboard_filtered_products(shop: Shop, **selections: tuple):
    for name, (first, last, category, on_sale) in selections.items():
        events = _filter_by_category_and_dates(
            shop.events, None, first or date.min, last or date.max
        )
        events = events if on_sale is None else events.where(on_sale=on_sale)
        products = (
            shop.products
            if category is None
            else shop.products.where(category=category)
        )
        scores = _compute_health_scores(events, products)
        for index, p in enumerate(products):
            own = events.where(product_id=p.product_id)
            bought = own.of(PURCHASE)
            price = _ratio(bought.sum("sale_price"), len(bought.all("sale_price")))
            figures = (
                bought.sum("amount"),
                bought.sum("quantity"),
                price,
                p.avg_rating,
                _conversion_rate(own),
            )
            score = scores.get(index, (None, None))
            yield name, p.product_id, p.product_name, p.category, *figures, _discounted_share(
                bought
            ), *score


def trending_calendar(shop: Shop):
    views = shop.events.of(VIEW)
    today = views[-1].day
    for item, rows in _filter_by_category_and_dates(
        views.where(is_listed=True), None, today - 27 * DAY, today
    ).by("product_id"):
        week = len(_filter_by_category_and_dates(rows, None, today - 6 * DAY, today))
        yield item, today, week / 7, len(rows) / 28, 4 * week / len(rows)


def stream_category_sliding_revenue(shop: Shop):
    windows = defaultdict(Rows)
    for e, quarters_ago in product(shop.purchases, range(4)):
        windows[
            datetime.fromtimestamp(
                (e.time.timestamp() // 900 - quarters_ago) * 900, UTC
            ),
            e.category,
        ].append(e)
    for (start, category), rows in windows.items():
        yield start, category, start + HOUR, len(rows), rows.sum("quantity"), rows.sum(
            "amount"
        )


def _build_revenue_series(
    shop: Shop, purchases: Rows, period: str = "day", step: timedelta = DAY
) -> list[float]:
    first = getattr(shop.purchases[0], period)
    last = getattr(shop.purchases[-1], period)
    revenue = {start: float(rows.sum("amount")) for start, rows in purchases.by(period)}
    return [
        revenue.get(first + number * step, 0.0)
        for number in range((last - first) // step + 1)
    ]


def _forecast_baseline(values: list[float], season: int, horizon: int):
    slope, intercept = linear_regression(range(len(values)), values)
    trend = [intercept + slope * number for number in range(len(values) + horizon)]
    for number in range(len(values), len(trend)):
        ratios = [
            values[n] / trend[n]
            for n in range(number % season, len(values), season)
            if trend[n] > 0.01
        ]
        yield number, trend[number], mean(ratios or [1]), trend[number] * mean(
            ratios or [1]
        )


def forecast_baseline_daily(shop: Shop):
    for category, rows in shop.purchases.by("category"):
        for number, *figures in _forecast_baseline(
            _build_revenue_series(shop, rows), 7, 30
        ):
            yield category, shop.purchases[0].day + number * DAY, *figures


def forecast_baseline_hourly(shop: Shop):
    for number, *figures in _forecast_baseline(
        _build_revenue_series(shop, shop.purchases, "hour", HOUR), 24, 168
    ):
        yield shop.purchases[0].hour + number * HOUR, *figures


def forecast_backtest(shop: Shop):
    for category, rows in shop.purchases.by("category"):
        values = _build_revenue_series(shop, rows)
        days = range(len(values) - 28, len(values))
        forecasts = {
            "last_week": [values[day - 7] for day in days],
            "weekday_mean": [mean(values[day - 28 : day : 7]) for day in days],
            "overall_mean": [mean(values[: day - (day - days[0]) % 7]) for day in days],
        }
        for method, predicted in forecasts.items():
            errors = [
                abs(forecast - values[day])
                for forecast, day in zip(predicted, days, strict=True)
            ]
            shares = [
                error / values[day]
                for error, day in zip(errors, days, strict=True)
                if values[day] >= 0.01
            ]
            yield category, method, mean(errors), math.hypot(*errors) / math.sqrt(
                28
            ), _ratio(sum(shares), len(shares))


def revenue_decomposition(shop: Shop):
    for category, rows in shop.purchases.by("category"):
        values = _build_revenue_series(shop, rows)
        trend = {
            day: mean(values[day - 3 : day + 4]) for day in range(3, len(values) - 3)
        }
        effects = [
            mean(values[day] - trend[day] for day in trend if day % 7 == weekday)
            for weekday in range(7)
        ]
        for day, value in enumerate(values):
            seasonal = effects[day % 7] - mean(effects)
            remainder = value - trend[day] - seasonal if day in trend else None
            yield category, shop.purchases[0].day + day * DAY, value, trend.get(
                day
            ), seasonal, remainder
